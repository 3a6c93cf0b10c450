"""Column expressions: tokenizers, strict JSON checks, file-name patterns, numbers."""
