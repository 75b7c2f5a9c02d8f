"""Span classifier features that the labelers do not use: value shape, entropy and arbitrary context words."""

import math
import zlib
from collections import Counter

from feltmill.llm.pii_labelers import Mention

# Number of feature hashing buckets, and therefore classifier weights, per PII kind.
NUM_FEATURE_BUCKETS = 1 << 14


def extract_features(mention: Mention) -> tuple[int, ...]:
    """Return a fixed-length tuple of hashed feature indexes for a span.

    Each feature is crossed with the value's character classes, so that weights learned for one format
    (e.g. dotted addresses) do not affect another (e.g. times of day).
    """
    char_counts = Counter(mention.value)
    length = len(mention.value)
    char_classes = "".join(sorted(set(map(_char_class, char_counts))))
    entropy = (
        sum(count * math.log2(length / count) for count in char_counts.values())
        / length
    )
    prev_char = mention.before.rstrip(" ")[-1:]
    features = (
        "",
        length.bit_length(),
        round(2 * entropy),
        prev_char and _char_class(prev_char),
        *["", "", *mention.words_before][-2:],
        "".join(mention.words_after),
    )
    feature_keys = (
        f"{index} {char_classes} {feature}".encode()
        for index, feature in enumerate(features)
    )
    return tuple(zlib.crc32(key) % NUM_FEATURE_BUCKETS for key in feature_keys)


def _char_class(sign: str) -> str:
    return (
        "9"
        if sign.isdigit()
        else "A" if sign.isupper() else "a" if sign.isalpha() else sign
    )
