"""Column expressions: the CLF grammar, stamp formatting and legacy charsets."""
