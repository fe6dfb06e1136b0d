"""Column-level helpers: code normalisation, safe arithmetic, name spellings."""
