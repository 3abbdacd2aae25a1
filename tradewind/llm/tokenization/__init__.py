"""SentencePiece encoding and decoding."""
