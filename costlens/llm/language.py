"""Language identification with string kernels.

A text is the set of character n-grams (up to three letters) that occur in it.
The kernel of two texts is the number of n-grams they share, over the geometric
mean of their numbers. Landmark texts of each language span the kernel space
(Nystroem), and one ridge regression per language separates it from the rest.
As this kernel is linear in the n-grams, landmarks and weights fold into one
matrix, and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.text import whole_text

BITS = 15
LANDMARKS = 64
# Labelled texts per language that the model is fitted on; all of them if there are fewer.
LABELLED = 300
RIDGE = 1e-3
UNKNOWN = "und"
_BATCH = 128


def _letters() -> np.ndarray:
    """For every code point its number as a lower-case letter, or 0 if it is no letter."""
    codes = np.zeros(sys.maxunicode + 1, dtype=np.uint32)
    letters = [c for c in range(sys.maxunicode + 1) if chr(c).isalpha()]
    codes[letters] = [ord(chr(c).lower()[0]) for c in letters]
    return codes


def ngrams(texts: list[str], letters: np.ndarray) -> np.ndarray:
    """A row of ``2 ** BITS`` flags per text: which (hashed) n-grams it holds. No letter, no flag."""
    flags = np.zeros((len(texts), 1 << BITS), dtype=np.float32)
    for row, text in zip(flags, texts):
        one = letters[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
        if not one.any():
            continue
        one = np.concatenate([[0], one, [0]]).astype(np.uint32) * np.uint32(2654435761)
        two = (one[:-1] ^ (one[1:] >> np.uint32(7))) * np.uint32(2246822519)
        three = (two[:-1] ^ (one[2:] >> np.uint32(11))) * np.uint32(3266489917)
        for grams in (one, two, three):
            row[grams >> np.uint32(32 - BITS)] = 1
    return flags


def _unit(flags: np.ndarray) -> np.ndarray:
    size = flags.sum(axis=1, keepdims=True, dtype=np.float32)
    return flags / np.sqrt(np.maximum(size, 1))


def fit(flags: np.ndarray, languages: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The languages and the matrix that scores n-gram rows, from labelled rows."""
    names = sorted(set(languages))
    marks = np.concatenate([np.flatnonzero(languages == name)[:LANDMARKS] for name in names])
    landmarks = _unit(flags[marks])
    kernel = np.concatenate([_unit(flags[at:at + _BATCH]) @ landmarks.T
                             for at in range(0, len(flags), _BATCH)]).astype(np.float64)
    targets = np.stack([languages == name for name in names], axis=1).astype(np.float64)
    # Languages count alike, however many texts each has.
    weight = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) * len(flags) / len(names)
    inner = kernel.T @ (weight * kernel) + RIDGE * len(flags) * kernel[marks]
    solved = np.linalg.lstsq(inner, kernel.T @ (weight * targets), rcond=1e-10)[0]
    return names, landmarks.T @ solved.astype(np.float32)


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text",
          lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Fit the model on up to ``LABELLED`` texts per language, picked by a hash of their ids.

    Texts without a label or without a letter are not used. Only the sampled
    texts' n-gram flags (packed, 4 KB each) reach the driver.
    """
    rows = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {row[0]: row[1] for row in rows.groupBy(lang).count().collect()}
    if not counts:
        return [], np.zeros((1 << BITS, 0), dtype=np.float32)
    place = F.pmod(F.xxhash64(F.col(doc_id), F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    share = F.coalesce(*[F.when(F.col(lang) == name, F.lit(min(1.0, 2 * LABELLED / n))) for name, n in counts.items()])
    first = Window.partitionBy("lang").orderBy("place", "id")
    sample = rows.select(F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"),
                         place.alias("place")).filter(F.col("place") <= share)

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        letters = _letters()
        return pd.Series([np.packbits(ngrams([text], letters)[0].astype(bool)).tobytes() for text in texts])

    sample = sample.select("id", "lang", "place", packed("text").alias("flags"))
    sample = sample.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= LABELLED)
    sample = sample.orderBy("lang", "n").toPandas()
    flags = np.unpackbits(np.stack([np.frombuffer(f, dtype=np.uint8) for f in sample["flags"]]), axis=1)
    return fit(flags, sample["lang"].to_numpy())


def predict(model: tuple[list[str], np.ndarray], text: str = "text") -> Column:
    """A struct of ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    names, matrix = model

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        letters = _letters()
        found, scores = [], []
        for at in range(0, len(texts), _BATCH):
            flags = ngrams(texts.iloc[at:at + _BATCH].tolist(), letters)
            known = flags.any(axis=1) & bool(names)
            score = _unit(flags) @ matrix if names else np.zeros((len(flags), 1))
            best = score.argmax(axis=1)
            found += [names[b] if k else UNKNOWN for b, k in zip(best, known)]
            scores += np.where(known, np.clip(score.max(axis=1), 0, 1), 0).tolist()
        return pd.DataFrame({"lang_pred": found, "score": scores})

    return predicted(whole_text(text))
