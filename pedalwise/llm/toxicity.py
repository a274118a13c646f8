"""Score texts for toxicity and point to the offending words.

A linear-chain conditional random field tags every word as clean or toxic. A word and its
beginnings weigh in with evidence learned for them, so that compounds and inflected forms
count too, and neighbouring tags with how often they follow each other;
the forward-backward algorithm turns both into a probability for every word. A document's
score comes from its most suspicious word and from the number of toxic words to expect.

Labels exist for whole documents only. Words are therefore labelled first: in a toxic
document, those with a piece that toxic documents use far more often than clean ones are
toxic, and every other word is clean.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwise.llm.text_bytes import rolling_sums, span_hashes, text_groups
from pedalwise.llm.words import Words, find_words

#: Training takes at most so many labelled documents of each class, chosen by a hash of their id.
TRAINING_DOCUMENTS = 1500
#: Of these, as many as have so many characters together, and none with more than a hundredth of that.
TRAINING_CHARACTERS = 8_000_000
#: Besides the whole word, its beginnings of these lengths are evidence.
BEGINNINGS = (8, 7, 6, 5)
#: A word is labelled toxic when the log odds of one of its pieces for toxic documents surely reach
#: this: so many standard errors below the estimate, which keeps out what is merely rare.
TOXIC_LOG_ODDS, STANDARD_ERRORS = 1.1, 2.5
ROUNDS = 15
#: Learning takes so many texts, or chains of words, at once, which bounds its memory.
TEXTS_AT_ONCE, CHAINS_AT_ONCE = 250, 2000
#: Tag chains are cut after so many words, and at the end of each text.
CHAIN_WORDS = 64
REJECT_AT = 0.7


class Tagger(NamedTuple):
    """A trained field: evidence by piece of a word, evidence for any word, links between tags."""

    known: np.ndarray  #: hashes of the pieces with evidence of their own, ascending
    weight: np.ndarray
    any_word: float
    links: np.ndarray  #: 2 x 2, from tag to tag
    document: np.ndarray  #: constant, weight of the highest word, weight of the expected number


def held_out(doc_id: Column) -> Column:
    """One document in three takes no part in training, told by its id alone."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def word_pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For every distinct word the hashes of the word and its beginnings, 0 where it is too
    short for one, and for every word the number of its distinct word."""
    sums = rolling_sums(words.points)
    whole, first, same = np.unique(span_hashes(sums, words.start, words.end), return_index=True, return_inverse=True)
    start, end = words.start[first], words.end[first]
    pieces = [whole] + [np.where(end - start > n, span_hashes(sums, start, np.minimum(start + n, end)), np.uint64(0)) for n in BEGINNINGS]
    return np.stack(pieces, 1).view(np.int64), same


def chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the chains of words begin and how long they are."""
    opens = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))[:len(text)]
    lengths = np.diff(np.append(opens, len(text)))
    parts = -(-lengths // CHAIN_WORDS)
    nr = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(opens, parts) + nr * CHAIN_WORDS, np.minimum(np.repeat(lengths, parts) - nr * CHAIN_WORDS, CHAIN_WORDS)


def marginals(evidence: np.ndarray, links: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability that each word is toxic, and the expected number of each pair of tags.

    evidence: log odds of each word. All chains advance together, the longest first.
    """
    order = np.argsort(-length)
    start, length = start[order], length[order]
    move = np.exp(links)
    odds = np.stack([np.ones(len(evidence)), np.exp(np.clip(evidence, -30, 30))], 1)
    forward, backward = np.empty_like(odds), np.ones_like(odds)
    steps = int(length.max(initial=0))
    active = [int(np.searchsorted(-length, -k, "left")) for k in range(steps)]
    for k in range(steps):
        at = start[:active[k]] + k
        forward[at] = odds[at] if k == 0 else odds[at] * (forward[at - 1] @ move)
        forward[at] /= forward[at].sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for k in range(steps - 1, 0, -1):
        at = start[:active[k]] + k
        behind = odds[at] * backward[at]
        both = forward[at - 1][:, :, None] * move * behind[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = behind @ move.T
        backward[at - 1] = back / back.sum(1, keepdims=True)
    joint = forward * backward
    return joint[:, 1] / joint.sum(1), pairs


def marginals_in_parts(evidence: np.ndarray, links: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same as ``marginals`` for chains in the order of their words, some of them at a time."""
    toxic, pairs = np.zeros(len(evidence)), np.zeros((2, 2))
    for first in range(0, len(start), CHAINS_AT_ONCE):
        begin, size = start[first:first + CHAINS_AT_ONCE], length[first:first + CHAINS_AT_ONCE]
        words = slice(begin[0], begin[-1] + size[-1])
        toxic[words], more = marginals(evidence[words], links, begin - begin[0], size)
        pairs += more
    return toxic, pairs


def document_features(toxic: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per text: 1, the highest probability of a word, and the log of the expected toxic words."""
    highest = np.zeros(texts)
    np.maximum.at(highest, text, toxic)
    return np.stack([np.ones(texts), highest, np.log1p(np.bincount(text, toxic, minlength=texts))], 1)


def learn(texts: pa.Table) -> Tagger:
    """Fit the field and the document score on labelled texts (text, toxic)."""
    label, seen, distinct = np.array(texts.column("toxic").to_pylist(), float), 0, 0
    pieces_of, word, text = [], [], []  # the pieces of distinct words; which word each one in the texts is
    for batch, data, bounds in text_groups(iter(texts.to_batches())):
        words = find_words(data, bounds)
        pieces, same = word_pieces(words)
        pieces_of.append(pieces)
        word.append((same + distinct).astype(np.int32))
        text.append((words.text + seen).astype(np.int32))
        seen, distinct = seen + len(batch), distinct + len(pieces)
    pieces, word, text = (np.concatenate(x) if x else np.zeros(empty, np.int32)
                          for x, empty in ((pieces_of, (0, 1 + len(BEGINNINGS))), (word, 0), (text, 0)))
    _, first, same = np.unique(pieces[:, 0], return_index=True, return_inverse=True)
    pieces, word = pieces[first], same.astype(np.int32)[word]

    # In how many toxic and clean documents each piece is, and what that says about its words.
    known, at = np.unique(pieces, return_inverse=True)
    at = at.reshape(pieces.shape)
    share = (label.sum() + 1) / (len(label) + 2)
    toxic_texts, clean_texts = np.full(len(known), share), np.full(len(known), 1 - share)
    said = np.unique(text * np.int64(max(len(pieces), 1)) + word)
    parts = np.searchsorted(said, np.arange(0, seen + TEXTS_AT_ONCE, TEXTS_AT_ONCE) * len(pieces))
    for part in np.split(said, parts[1:-1]):  # whole texts, so that each counts once for a piece
        of, which = np.divmod(part, max(len(pieces), 1))
        of, piece = np.divmod(np.unique(of[:, None] * len(known) + at[which]), max(len(known), 1))
        toxic_texts += np.bincount(piece, label[of], minlength=len(known))
        clean_texts += np.bincount(piece, 1 - label[of], minlength=len(known))
    odds = np.log(toxic_texts / clean_texts) - np.log(share / (1 - share))
    surely = np.where(known != 0, odds - STANDARD_ERRORS * np.sqrt(1 / toxic_texts + 1 / clean_texts), -np.inf)
    tag = ((surely[at].max(1, initial=-np.inf) >= TOXIC_LOG_ODDS)[word] & (label[text] == 1)).astype(float)

    times = np.bincount(at.ravel(), np.repeat(np.bincount(word, minlength=len(pieces)), pieces.shape[1]), minlength=len(known))
    own = np.flatnonzero((times >= 3) & (known != 0))
    place = np.full(len(known), len(own))
    place[own] = np.arange(len(own))
    feature, width = place[at], pieces.shape[1]
    start, length = chains(text)
    inside = np.ones(len(text), bool)
    inside[start] = False
    later = np.flatnonzero(inside)
    true_pairs = np.bincount((2 * tag[later - 1] + tag[later]).astype(int), minlength=4).reshape(2, 2)

    def by_piece(value: np.ndarray) -> np.ndarray:
        by_word = np.bincount(word, value, minlength=len(pieces))
        return np.bincount(feature.ravel(), np.repeat(by_word, width), minlength=len(own) + 1)[:-1]

    many, tagged = by_piece(np.ones(len(text))), by_piece(tag)
    any_word, links = np.log((tag.sum() + 0.05) / (len(tag) - tag.sum() + 1)), np.zeros((2, 2))
    weight = np.append((np.log((tagged + 0.05) / (many - tagged + 1)) - any_word) / width, 0.0)
    for _ in range(ROUNDS if len(text) else 0):
        toxic, pairs = marginals_in_parts(any_word + weight[feature].sum(1)[word], links, start, length)
        weight[:-1] += (by_piece(tag - toxic) - 0.02 * weight[:-1]) / (many + 1)
        any_word += (tag - toxic).mean()
        links += (true_pairs - pairs) / max(len(later), 1)

    toxic, _ = marginals_in_parts(any_word + weight[feature].sum(1)[word], links, start, length)
    features, document = document_features(toxic, text, len(label)), np.zeros(3)
    for _ in range(25 if len(label) else 0):
        p = 1 / (1 + np.exp(-features @ document))
        slope = features.T @ (label - p) - 0.01 * document
        document += np.linalg.solve((features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(3), slope)
    return Tagger(known[own], weight[:-1], float(any_word), links, document)


def learn_from(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Fit on documents (doc_id, text) with labels (doc_id, toxic), a bounded number of each class."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    chosen = None
    for toxic in (0, 1):
        part = known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
        chosen = part if chosen is None else chosen.union(part)
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("size", F.coalesce(F.length("text"), F.lit(0)))
             .where(F.col("size") <= TRAINING_CHARACTERS // 100))
    upto = F.sum("size").over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    return learn(texts.withColumn("upto", upto).where(F.col("upto") <= TRAINING_CHARACTERS).orderBy("doc_id").select("text", "toxic").toArrow())


def score_group(field: Tagger, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, Words, np.ndarray]:
    """The scores of some texts, their words, and the probability of each word to be toxic."""
    words = find_words(data, bounds)
    pieces, same = word_pieces(words)
    at = np.minimum(np.searchsorted(field.known, pieces), max(len(field.known) - 1, 0))
    weight = np.where(field.known[at] == pieces, field.weight[at], 0.0) if len(field.known) else np.zeros(pieces.shape)
    toxic, _ = marginals(field.any_word + weight.sum(1)[same], field.links, *chains(words.text))
    return 1 / (1 + np.exp(-document_features(toxic, words.text, len(bounds) - 1) @ field.document)), words, toxic


def score_texts(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Per document row: doc_id, score from 0 to 1 and spans, the toxic words with start and end
    (in characters) and probability.

    Null and empty texts have no span and get the score of a text without any suspicious word.
    Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_groups(batches):
            score, words, toxic = score_group(shared.value, data, bounds)
            bad = np.flatnonzero(toxic >= 0.5)
            begin = words.bounds[words.text[bad]]
            spans = pa.StructArray.from_arrays([pa.array((words.start[bad] - begin).astype(np.int32)),
                                                pa.array((words.end[bad] - begin).astype(np.int32)), pa.array(toxic[bad])], fields=list(kind.value_type))
            upto = np.searchsorted(words.text[bad], np.arange(len(batch) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.ListArray.from_arrays(pa.array(upto), spans)],
                                             ["doc_id", "score", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        rows, "doc_id long, score double, spans array<struct<start: int, end: int, probability: double>>")


def keep_clean(documents: DataFrame, tagger: Tagger, reject_at: float = REJECT_AT) -> DataFrame:
    """The documents, with all their columns, that score below the limit."""
    texts = documents.select("text", F.struct("*").alias("document"))
    shared = documents.sparkSession.sparkContext.broadcast(tagger)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_groups(batches):
            score, *_ = score_group(shared.value, data, bounds)
            yield batch.filter(pa.array(score < reject_at))

    return texts.mapInArrow(rows, texts.schema).select("document.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, with the words that it rests on."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_texts(documents, learn_from(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "spans")
