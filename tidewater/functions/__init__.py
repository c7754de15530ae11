"""Column helpers: time arithmetic, tokenizers, money and vectors."""
