"""Tables updated incrementally from a stream of logs or converted rows.

Files arrive weeks late and duplicates arrive out of order, so no watermark could safely expire a key.
State is therefore stored in Parquet tables rather than in Spark's state store. Each table records its
last committed batch, and Spark replays only the interrupted batch on restart, so every row is applied
exactly once and results do not depend on batch boundaries.
"""
