"""Word-shape features, computed by replacing each letter and digit with its character class."""

import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentloom.llm.arrays import find_run_boundaries
from rentloom.llm.batches import buffers_to_binary_array, texts_to_buffers
from rentloom.llm.crf import TokenSequences
from rentloom.llm.words import Words

# Number of words on each side, within the same line, used to predict a word's label.
CONTEXT_RADIUS = 2
# Cue words that precede or accompany PII. All other words are represented only by their shape.
_CUES = {
    "title": ("mr", "mrs", "ms", "dr", "prof", "herr", "frau", "mme", "sra"),
    "name": ("name",),
    "street": ("street", "road", "avenue", "lane", "boulevard"),
    "phone": ("phone", "tel", "call", "fax"),
    "secret": ("token", "password", "secret", "key", "api_key", "bearer"),
    "other": ("card", "ip", "version"),
    "reference": (
        "isbn",
        "issn",
        "doi",
        "order",
        "invoice",
        "commit",
        "checksum",
        "md5",
        "sha1",
    ),
    "time": ("in", "since", "until", "after", "before"),
    # Common given names that are not also ordinary words.
    "given": tuple(
        "ahmed andrew barbara carlos charles daniel david elizabeth emily emma george james jennifer jessica john "
        "joseph juan julia karen laura linda lisa maria mary matthew michael mohammed patricia paul peter pierre "
        "richard robert sarah sophie stefan susan thomas william".split()
    ),
}
_CUE_KINDS = {word: kind for kind, words in _CUES.items() for word in words}
CUE_WORDS = tuple(_CUE_KINDS)
GIVEN_NAMES = _CUES["given"]

# Non-ASCII characters are treated as lowercase letters.
_CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"X" * 26 + b"d" * 10 + b"x" * (26 + 128),
)
_RUN = re.compile(r"(.)\1+")
_LETTER_RUN = re.compile("[xX]+")
_PUNCTUATION = frozenset(string.punctuation)


def extract_shape_features(shape: str, cue_id: int) -> list[str]:
    """Return the features of a word shape such as ``Xxxx.dd@xxx.xx,``.

    ``cue_id`` is a 1-based index into ``CUE_WORDS``, or 0 for other words. Cue words omit the regular shape
    features; otherwise the model would learn to treat every word shaped like "Mr." as a title.
    """
    if cue_id:
        word = CUE_WORDS[cue_id - 1]
        return [
            "any",
            f"cue={word}",
            f"kind={_CUE_KINDS[word]}",
            f"kind={_CUE_KINDS[word]} first={shape[0]}",
        ]
    stripped = shape.strip(string.punctuation)
    short_shape = _RUN.sub(r"\1", stripped)
    n_digits = stripped.count("d")
    features = [
        "any",
        "no cue",
        f"short={short_shape[:10]}",
        f"ending={short_shape[-4:]}",
        f"length={len(stripped).bit_length()}",
        f"changes={min(len(short_shape) // 4, 4)}",
        f"digits={min(n_digits, 20)}",
        f"first={shape[0]}",
        f"last={shape[-1]}",
        *[f"has={char}" for char in sorted(_PUNCTUATION.intersection(short_shape))],
    ]
    if "@" in stripped:
        features.append(f"dot after at={'.' in stripped.partition('@')[2]}")
    if n_digits:
        features.append(
            f"number={shape[0]}{_LETTER_RUN.sub('x', stripped)[:20]}"
            if len(short_shape) < 8
            else "mixed"
        )
    return features


def build_line_sequences(texts: pa.Array, words: Words) -> TokenSequences:
    """Build one token sequence per line. Features are computed once per distinct (shape, cue) pair."""
    vocab_bytes, offsets = texts_to_buffers(words.vocabulary)
    shapes = buffers_to_binary_array(
        np.frombuffer(vocab_bytes.tobytes().translate(_CHAR_CLASS_TABLE), np.uint8),
        offsets,
    ).dictionary_encode()
    normalized = pc.ascii_trim(
        pc.ascii_lower(words.vocabulary.cast(pa.large_string())), string.punctuation
    )
    cue_ids = (
        pc.index_in(normalized, pa.array(CUE_WORDS, pa.large_string()))
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    type_keys, type_ids = np.unique(
        shapes.indices.to_numpy().astype(np.int64) << 8 | cue_ids, return_inverse=True
    )
    distinct_shapes = shapes.dictionary.to_pylist()
    features = [
        extract_shape_features(distinct_shapes[key >> 8].decode(), key & 0xFF)
        for key in type_keys.tolist()
    ]

    line_breaks = np.flatnonzero(texts_to_buffers(texts)[0] == ord("\n"))
    bounds = find_run_boundaries(
        np.searchsorted(line_breaks, words.starts), words.owners()
    )
    # Separate the lines with padding tokens, which have their own token type.
    positions = np.arange(len(words.codes)) + CONTEXT_RADIUS * np.repeat(
        np.arange(1, len(bounds)), np.diff(bounds)
    )
    padded = np.full(len(positions) + CONTEXT_RADIUS * len(bounds), len(features))
    padded[positions] = type_ids[words.codes]
    neighbours = np.array(
        [
            padded[positions + shift]
            for shift in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)
        ]
    )
    return TokenSequences([*features, ["any", "gap"]], neighbours, bounds)
