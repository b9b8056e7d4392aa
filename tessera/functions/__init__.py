"""Column expressions: tokenizers, link-list parsers and vector distances."""
