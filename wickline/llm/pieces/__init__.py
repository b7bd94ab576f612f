"""SentencePiece encoding and decoding. Very large documents are encoded in parallel using a max-plus scan."""

from wickline.llm.pieces.codec import decode, default_model_path, encode

__all__ = ["decode", "default_model_path", "encode"]
