"""Preparing language-model training data with Spark: quality rules, de-duplication, page
text extraction, URL rules, benchmark decontamination, chat rendering and packing."""
