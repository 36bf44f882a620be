"""The warehouse model as DataFrame transformations, shared by loads, streams and reports."""
