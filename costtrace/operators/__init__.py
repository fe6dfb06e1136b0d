"""DataFrame operators, one module per stage plus generic and audit ones."""
