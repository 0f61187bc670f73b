"""N-gram statistics and next-word prediction over large text corpora, as PySpark DataFrame plans."""
