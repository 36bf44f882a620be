"""Tiffin: an incremental food-delivery warehouse built from Spark jobs."""
