"""Operations that turn a raw text corpus and its embeddings into training data.

Each module holds one operator with a general DataFrame interface; ``jobs``
holds the thin ``(spark, folder)`` entry points.
"""
