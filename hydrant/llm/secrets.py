"""Secrets in texts: fixed patterns, and a conditional random field for what they miss.

The field tags every token as the begin of a secret, its inside or outside of
any, from the token's shape, the words around it and features of the whole
text.  It is fitted on texts of the corpus into which made-up secrets of many
forms are written, and decoded by Viterbi.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hydrant.llm.chunks import ChunkEncoder, text_slices, worker_encoder
from hydrant.sources.tables import read_table

#: An assignment of 12 or more characters to a telling name, an access key, and a long hexadecimal number.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

#: The field is fitted on at most so many documents, taken in order of a hash of their id.
TRAINING_ROWS = 300

#: Words and the sizes of the tables of features.
TOKEN = re.compile(r"[\w+/.\-]+={0,2}|[^\s\w+/.\-]+")
NUMBER, HEX_ONLY = re.compile(r"\d+"), re.compile("[0-9a-fA-F]+")
SIZES = (4, 8, 12, 16, 20, 28, 40)
WORDS, SHAPES, FILES = 1 << 10, 1 << 10, 16
BEGIN, INSIDE, OUTSIDE = range(3)

#: The field is fitted on pieces of so many words.
PIECE_WORDS = 60

#: By so much a token's score as a secret must exceed that of an ordinary word.
CAUTION = 2.0

#: Neighbours whose words count, by distance.
NEIGHBOURS = (-3, -2, -1, 1)

Span = tuple[int, int, str]


def fixed_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns: start, end and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _shape(token: str) -> int:
    """Length, kinds of characters, changes between letters and digits, and whether it could be hexadecimal, in ten bits."""
    shape = bisect_right(SIZES, len(token)) | (token.upper() != token) << 3 | (token.lower() != token) << 4
    if token.isalpha():
        return shape
    numbers = len(NUMBER.findall(token))
    return shape | (numbers > 0) << 5 | (not token.isalnum()) << 6 | min(3, numbers // 2) << 7 | (HEX_ONLY.fullmatch(token) is not None) << 9


def _factors() -> np.ndarray:
    """The features that each shape has: its size with each of its other parts."""
    shapes = np.arange(SHAPES)
    size = shapes & 7
    parts = [size * 16 + (shapes >> 3 & 15), 128 + size * 4 + (shapes >> 7 & 3), 160 + size * 2 + (shapes >> 9)]
    out = np.zeros((SHAPES, 176), np.float32)
    for part in parts:
        out[shapes, part] = 1
    return out


def _codes(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each token its shape and, in the bits above, a hash of its word."""
    out, length = [], np.zeros(len(chunks), np.int64)
    for k, chunk in enumerate(chunks):
        tokens = TOKEN.findall(chunk)
        length[k] = len(tokens)
        out += [_shape(t) | (1 + crc32(t.lower().strip("=").encode()) % (WORDS - 1)) << 10 for t in tokens]
    return np.array(out, np.int64), length


@dataclass
class SecretTagger:
    shape: np.ndarray  # score of each tag by shape, by word at each neighbour, and by feature of the text
    words: np.ndarray
    file: np.ndarray
    moves: np.ndarray  # score of one tag after another
    caution: float = 0.0  # added to the score of being outside, so that doubtful tokens stay

    def scores(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The score of each tag at each token."""
        shape, word, owner, file = _features(codes, lengths)
        out = self.shape[shape] + self.file[file][owner]
        for k, distance in enumerate(NEIGHBOURS):
            out += self.words[k][_beside(word, owner, distance)]
        return out

    def tags(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags of all texts.

        Where a tag wins by more than any moves can change, it is settled,
        and only the runs between such tokens go through Viterbi.
        """
        scores = self.scores(codes, lengths)
        scores[:, OUTSIDE] += self.caution
        tags = np.full(len(codes), OUTSIDE)
        margin = 2 * (self.moves.max() - self.moves.min())
        owner = np.repeat(np.arange(len(lengths)), lengths)
        settled = scores[:, OUTSIDE] - scores[:, :OUTSIDE].max(axis=1) > margin
        at = np.flatnonzero(~settled)
        if not len(at):
            return tags
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(owner[at], prepend=-1) != 0))
        start, size = at[first], np.diff(np.append(first, len(at)))
        order = np.argsort(-size, kind="stable")
        start, size = start[order], size[order]
        inner = (start > 0) & (owner[start - 1] == owner[start])
        best = scores[start] + np.where(inner[:, None], self.moves[OUTSIDE], 0)
        back = []
        for step in range(1, int(size[0])):
            live = int(np.searchsorted(-size, -step, "left"))  # runs longer than step
            ways = best[:live, :, None] + self.moves
            back.append(ways.argmax(axis=1))
            best[:live] = ways.max(axis=1) + scores[start[:live] + step]
        end = start + size
        followed = end < len(codes)
        followed[followed] = owner[end[followed]] == owner[start[followed]]
        tag = (best + np.where(followed[:, None], self.moves[:, OUTSIDE], 0)).argmax(axis=1)
        for step in range(int(size[0]) - 1, -1, -1):
            live = int(np.searchsorted(-size, -step, "left"))
            tags[start[:live] + step] = tag[:live]
            if step:
                tag[:live] = back[step - 1][np.arange(live), tag[:live]]
        return tags


def _features(codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shape and word of each token, the text it is of, and each text's feature: its length and share of symbols."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    shape = codes & (SHAPES - 1)
    symbols = np.bincount(owner, (shape >> 3 & 15) == 8, len(lengths)) / np.maximum(lengths, 1)
    file = np.searchsorted([20, 200, 2000], lengths) * 4 + np.searchsorted([0.05, 0.2, 0.5], symbols)
    return shape, codes >> 10, owner, file


def _beside(word: np.ndarray, owner: np.ndarray, distance: int) -> np.ndarray:
    """The word at a distance, 0 where the text ends before it."""
    out = np.zeros_like(word)
    here, there = (slice(-distance, None), slice(None, distance)) if distance < 0 else (slice(None, -distance), slice(distance, None))
    out[here] = np.where(owner[here] == owner[there], word[there], 0)
    return out


def _invented(draw: random.Random) -> tuple[str, str]:
    """A made-up secret and the words before it."""
    mixed = string.ascii_letters + string.digits
    body = "".join(draw.choices(draw.choice([mixed, mixed + "+/", "0123456789abcdef", string.ascii_uppercase + string.digits, mixed + "_-"]), k=draw.randint(16, 64)))
    value = draw.choice(["", "", "", "ghp_", "sk-", "xoxb-", "AKIA", "eyJ"]) + body + draw.choice(["", "", "=", "=="])
    name = draw.choice(["password", "passwd", "secret", "token", "api_key", "key", "pwd", "credential", "auth", "Bearer", "private_key", "client_secret"])
    return draw.choice([f'{name} = "', f"{name}: ", f"{name}=", f"{name} is ", f"{name} ", f"'{name}': '", ""]), value


def _innocent(draw: random.Random) -> str:
    """Made-up text that is no secret though it may look like one."""
    number = "".join(draw.choices(string.digits, k=12))
    word = "".join(draw.choices(string.ascii_lowercase, k=draw.randint(12, 30)))
    return draw.choice([f"{word}@{word[:6]}.example", f"https://{word[:9]}.example/{word}/{number[:4]}", f"+1 ({number[:3]}) {number[3:6]}-{number[6:10]}", f"{number[:2]}.{number[2:5]}.{number[5:7]}.{number[7:9]}", word, f"token {word[:7]}", f"password: {word[:6]}", f"2{number[:3]}-0{number[4]}-1{number[5]}", f"v{number[0]}.{number[1:3]}.{number[3]}", word.upper()])


def fit(texts: list[str], steps: int = 60, seed: int = 7) -> SecretTagger:
    """Fit the field by gradient steps on the likelihood of the tags of ``texts`` with made-up secrets written into them."""
    draw = random.Random(seed)
    codes, tags, lengths = [], [], []
    for text in texts or ["a text"]:
        running = text.split(" ")
        for words in (running[a : a + PIECE_WORDS] for a in range(0, len(running), PIECE_WORDS)):
            for _ in range(draw.choice([0, 0, 0, 1, 2])):
                lead, value = _invented(draw)
                words.insert(draw.randint(0, len(words)), f"{lead}\0{value}\0" + '"' * lead.endswith('"') + "'" * lead.endswith("'"))
                words.insert(draw.randint(0, len(words)), _innocent(draw))
            parts = " ".join(words).split("\0")
            line = "".join(parts)
            at = np.cumsum([0, *map(len, parts)])
            spans = [(at[k], at[k + 1]) for k in range(1, len(parts), 2)] + [s[:2] for s in fixed_spans(line)]
            found = list(TOKEN.finditer(line))
            if not found:
                continue
            code, _ = _codes([line])
            secret = np.array([len(m[0]) > 7 and any(a < m.end() and m.start() < b for a, b in spans) for m in found])
            follows = np.append(False, secret[:-1])
            codes.append(code)
            tags.append(np.where(secret, np.where(follows, INSIDE, BEGIN), OUTSIDE))
            lengths.append(len(code))
    order = np.argsort(-np.array(lengths), kind="stable")
    lengths = np.array(lengths)[order]
    code, tag = np.concatenate([codes[i] for i in order]), np.concatenate([tags[i] for i in order])
    shape, word, owner, file = _features(code, lengths)
    beside = [_beside(word, owner, d) for d in NEIGHBOURS]
    factors, start = _factors(), np.cumsum(lengths) - lengths
    live = [int(np.searchsorted(-lengths, -t, "left")) for t in range(int(lengths[0]) + 1)]  # pieces longer than t

    weights = [np.zeros((factors.shape[1], 3)), np.zeros((len(NEIGHBOURS), WORDS, 3)), np.zeros((FILES, 3)), np.zeros((3, 3))]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    truth = np.eye(3)[tag]
    same = owner[1:] == owner[:-1]
    moved = np.bincount((tag[:-1] * 3 + tag[1:])[same], minlength=9).reshape(3, 3)
    sums = lambda at, values, size: np.stack([np.bincount(at, values[:, k], size) for k in range(3)], axis=1)
    for step in range(1, steps + 1):
        tagger = SecretTagger(factors @ weights[0], weights[1], weights[2], weights[3])
        e = np.exp(np.clip(tagger.scores(code, lengths), -30, 30))
        move = np.exp(weights[3])
        ahead, behind = e / e.sum(axis=1, keepdims=True), np.ones_like(e)
        for t in range(1, int(lengths[0])):  # forward and backward, all pieces together
            now = start[: live[t]] + t
            a = ahead[now - 1] @ move * e[now]
            ahead[now] = a / a.sum(axis=1, keepdims=True)
        for t in range(int(lengths[0]) - 1, 0, -1):
            now = start[: live[t]] + t
            b = (behind[now] * e[now]) @ move.T
            behind[now - 1] = b / b.sum(axis=1, keepdims=True)
        belief = ahead * behind
        belief /= belief.sum(axis=1, keepdims=True)
        pair = ahead[:-1][same][:, :, None] * move * (behind * e)[1:][same][:, None, :]
        pair = (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        error = belief - truth
        slopes = [factors.T @ sums(shape, error, SHAPES), np.stack([sums(b, error, WORDS) for b in beside]), sums(file[owner], error, FILES), pair - moved]
        for k, g in enumerate(slopes):  # Adam
            g = g / len(lengths) + 2e-3 * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            weights[k] = weights[k] - 0.1 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return SecretTagger(*(w.astype(np.float32) for w in (factors @ weights[0], *weights[1:])), caution=CAUTION)


def fit_on(docs: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> SecretTagger:
    """Fit on at most ``rows`` documents of the corpus, without repeating any; rows without id or text are left out."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    chosen = texts.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = texts.where("text is not null").join(F.broadcast(chosen), "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"))
    return fit([r.text for r in sample.orderBy("doc_id").toLocalIterator()])


def tagged_spans(texts: pa.Array, tagger: SecretTagger, encode: ChunkEncoder) -> list[list[Span]]:
    """For each text the spans that the field tags."""
    codes, lengths = encode(texts)
    tags = tagger.tags(codes.astype(np.int64), lengths)
    starts = np.cumsum(lengths) - lengths
    found: list[list[Span]] = [[] for _ in range(len(texts))]
    hits = np.flatnonzero(tags != OUTSIDE)
    for k in np.unique(np.searchsorted(starts, hits, "right") - 1).tolist():
        while not lengths[k]:
            k -= 1
        before = OUTSIDE
        for m, tag in zip(TOKEN.finditer(texts[k].as_py()), tags[starts[k] : starts[k] + lengths[k]].tolist()):
            if tag == INSIDE and before != OUTSIDE:
                found[k][-1] = (found[k][-1][0], m.end(), "tagged")
            elif tag != OUTSIDE:
                found[k].append((*m.span(), "tagged"))
            before = tag
    return found


def _spans(batches: Iterator[pa.RecordBatch], tagger: SecretTagger, text: int, name: str) -> Iterator[pa.RecordBatch]:
    encode = worker_encoder("secret features", lambda: ChunkEncoder(_codes))
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in text_slices(batches, text=text):
        rows = []
        for value, tagged in zip(batch.column(text).to_pylist(), tagged_spans(batch.column(text), tagger, encode)):
            spans = fixed_spans(value or "")
            spans += [t for t in tagged if not any(a < t[1] and t[0] < b for a, b, _ in spans)]
            rows.append([{"start": a, "end": b, "kind": k} for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, name])


def with_secrets(docs: DataFrame, tagger: SecretTagger, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with a column of spans ``start, end, kind`` in code points, by start and then kind.

    All matches of the fixed patterns are listed, and what the field tags
    beside them.  Null and empty texts have no spans.  An earlier column of
    that name is replaced.
    """
    docs = docs.drop(spans_col).withColumn(text_col, F.col(text_col).cast("string"))
    spans = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))
    schema = T.StructType([*docs.schema.fields, T.StructField(spans_col, spans)])
    return docs.mapInArrow(partial(_spans, tagger=tagger, text=docs.columns.index(text_col), name=spans_col), schema)


def redact(docs: DataFrame, spans_col: str, text_col: str = "text", mark: str = "<secret>") -> DataFrame:
    """``docs`` without the column of spans, and with ``mark`` for each span or run of spans that overlap.

    A column ``n_chars`` is set to the new length where a text has changed.
    """
    text, spans = F.col(text_col), F.col(spans_col)
    # The text between spans: from the furthest end so far to the next start.
    zero = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    step = lambda a, s: F.struct(
        F.greatest(a["end"], s["end"]).alias("end"),
        F.when(s["start"] < a["end"], a["text"]).otherwise(F.concat(a["text"], F.substring(text, a["end"] + 1, s["start"] - a["end"]), F.lit(mark))).alias("text"),
    )
    clean = F.aggregate(spans, zero, step, lambda a: F.concat(a["text"], F.substring(text, a["end"] + 1, F.length(text))))
    changed = F.size(spans) > 0
    docs = docs.withColumn(text_col, F.when(changed, clean).otherwise(text))
    if "n_chars" in docs.columns:
        docs = docs.withColumn("n_chars", F.when(changed, F.char_length(text_col)).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return docs.drop(spans_col)


def secrets_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All secrets of every document: counts by fixed pattern, a digest of their spans, and all spans as text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = with_secrets(docs, fit_on(docs)).drop("text")
    label = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    digest = F.sha2(F.array_join(F.transform(fixed, label), ",").cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), digest, F.array_join(F.transform("secrets", label), ",").alias("spans"))
