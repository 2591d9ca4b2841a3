"""Token ids of whole texts from a table of already encoded chunks.

A chunk is a run of blanks with the word after it.  No token of the supported
vocabularies crosses from a word into the blanks behind it, so the ids of a
text are the ids of its chunks in order.  Each task encodes a chunk once and
then looks it up, which is several times faster than encoding running text.
Punctuation behind a word is looked up apart from it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Code points that some regular-expression engine counts as blank.
BLANKS = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: A chunk ends where a space or newline follows a character that is no blank.
BOUNDARY = f"([^{BLANKS}])([ \n])"

#: Marks that no token joins to a letter before them; none of them ends a special token.
ENDS = ".,;:!?)]\"*#$%&"

#: Chunks and characters that a task remembers (some 150 bytes a chunk); beyond either the table starts anew.
MAX_CHUNKS, MAX_CHARS = 300_000, 9_000_000

#: So many new chunks are encoded in one call, which is faster than one by one.
JOINED = 1024

#: Bytes of text that are worked on at once, which bounds a task's memory.
SLICE_BYTES = 4_000_000


def text_slices(batches: Iterator[pa.RecordBatch], text: int = 1, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``size`` bytes of text (column number ``text``)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        bytes_ = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(bytes_, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start : start + length]``, one after another."""
    before = np.cumsum(length) - length
    return flat[np.repeat(start - before, length) + np.arange(int(length.sum()))]


def byte_characters() -> dict[str, int]:
    """The characters by which these vocabularies write bytes: printable ones stand for themselves, the others follow from U+0100."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class ChunkEncoder:
    """Encodes texts with ``encode``: from a list of chunks to all their ids in one array and each chunk's count.

    ``ends`` are marks that may be cut off the end of a chunk when they follow a letter.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], max_chunks: int = MAX_CHUNKS, ends: str = "") -> None:
        self.encode, self.max_chunks, self.ends = encode, max_chunks, ends
        self._clear()

    def _clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.start = self.length = self.uses = np.zeros(0, np.int64)
        self.chars = 0

    def _forget(self) -> None:
        """Keep the chunks that more than one slice has used, or none if these are too many as well."""
        kept = np.flatnonzero(self.uses > 1)
        names, flat, start, length = list(self.numbers), self.flat, self.start[kept], self.length[kept]
        self._clear()
        if len(kept) <= self.max_chunks // 2:
            self.numbers = {names[i]: k for k, i in enumerate(kept.tolist())}
            self.flat, self.start, self.length = gather(flat, start, length), np.cumsum(length) - length, length
            self.uses = np.ones(len(kept), np.int64)
            self.chars = sum(map(len, self.numbers))

    def _rows(self, chunks: list[str]) -> np.ndarray:
        """The table's row of each chunk (all different); unknown ones are encoded and added."""
        if len(self.numbers) > self.max_chunks or self.chars > MAX_CHARS:
            self._forget()
        rows = np.fromiter(map(self.numbers.get, chunks, repeat(-1)), np.int64, len(chunks))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new = [chunks[i] for i in missing.tolist()]
            rows[missing] = np.arange(len(self.numbers), len(self.numbers) + len(new))
            self.numbers.update(zip(new, rows[missing].tolist()))
            ids, length = self.encode(new)
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
            self.flat = np.concatenate([self.flat, ids.astype(np.uint32)])
            self.chars += sum(map(len, new))
        self.uses[rows] += 1
        return rows

    def _coded(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all chunks (all different) in one array, and each chunk's first place and count there."""
        as_list = lambda texts: texts.to_numpy(zero_copy_only=False).tolist()
        if not self.ends:
            rows = self._rows(as_list(chunks))
            return self.flat, self.start[rows], self.length[rows]
        words = pc.utf8_rtrim(chunks, characters=self.ends)
        last = pc.utf8_slice_codeunits(words, -1)
        # In some scripts, and for one letter of Latin, normalising a letter can leave a mark behind it.
        apart = pc.and_(pc.and_(pc.utf8_is_alpha(last), pc.less_equal(pc.binary_length(last), 2)), pc.not_equal(last, "\u0130"))
        words = pc.if_else(apart, words, chunks)
        cut = np.flatnonzero(pc.not_equal(pc.binary_length(words), pc.binary_length(chunks)).to_numpy(zero_copy_only=False))
        marks = [chunk[len(word) :] for chunk, word in zip(as_list(chunks.take(cut)), as_list(words.take(cut)))]
        parts = pa.chunked_array([words, pa.array(marks, words.type)]).combine_chunks().dictionary_encode()
        rows = self._rows(as_list(parts.dictionary))[parts.indices.to_numpy()]
        words, marks = rows[: len(chunks)], rows[len(chunks) :]
        length = self.length[words]
        length[cut] += self.length[marks]
        both = np.insert(words, cut + 1, marks)
        return gather(self.flat, self.start[both], self.length[both]), np.cumsum(length) - length, length

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts in one array, and the number of ids of each text (null counts as empty)."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        whole = pc.match_substring(texts, "\0")  # these hold the mark that is set between chunks
        plain = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
        runs = pc.match_substring_regex(texts, f"[{BLANKS}][ \n]|^[ \n]")  # only these need the slower search
        if pc.any(runs).as_py():
            plain = pc.if_else(runs, pc.replace_substring_regex(pc.if_else(runs, texts, ""), BOUNDARY, "\\1\0\\2"), plain)
        marked = pc.if_else(whole, "", plain)
        split = pc.split_pattern(marked, "\0")
        chunks = split.flatten().dictionary_encode()
        flat, start, length = self._coded(chunks.dictionary)
        which = chunks.indices.to_numpy()
        ids = gather(flat, start[which], length[which])
        ends = np.concatenate([[0], np.cumsum(length[which])])
        offsets = split.offsets.to_numpy()
        cuts = ends[offsets - offsets[0]]
        lengths = np.diff(cuts)
        if odd := np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            parts = [ids[a:b] for a, b in zip(cuts, cuts[1:])]
            for k in odd:
                parts[k], _ = self.encode([texts[k].as_py()])
                lengths[k] = len(parts[k])
            ids = np.concatenate(parts).astype(np.uint32)
        return ids, lengths


_KEPT: dict[str, ChunkEncoder] = {}


def worker_encoder(name: str, build: Callable[[], ChunkEncoder]) -> ChunkEncoder:
    """The Python worker's encoder of that name; tasks in turn share its table, and a worker has one table at a time."""
    if name not in _KEPT:
        _KEPT.clear()
        _KEPT[name] = build()
    return _KEPT[name]


def library_encoder(tokenizer_file: str) -> ChunkEncoder:
    """The encoder of a ``tokenizers`` JSON file."""
    return worker_encoder(tokenizer_file, lambda: _library_encoder(tokenizer_file))


def _word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[list[int]]] | None:
    """Encodes words of letters, with a space before them or not, by the tokenizer's byte-level model alone.

    Such a word is one piece to the model, so all steps before it can be left out; they take most of the time.
    None if the tokenizer does not treat words so.
    """
    pieces = [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(" né")] if tokenizer.pre_tokenizer else []
    of_byte = {byte: char for char, byte in byte_characters().items()}
    shown = lambda text: text.encode().decode("latin-1").translate(of_byte)
    if pieces not in ([shown("né")], [shown(" né")]):
        return None
    keep_space, normalizer, model = pieces == [shown(" né")], tokenizer.normalizer, tokenizer.model

    def encode(words: list[str]) -> list[list[int]]:
        text = "\n".join(words)
        if normalizer:
            words = normalizer.normalize_str(" ".join(text.split())).split(" ")
            if not all(map(str.isalpha, words)):  # a letter may become one with a mark of its own
                return [tokenizer.encode(w, add_special_tokens=False).ids for w in text.split("\n")]
            text = "\n".join(words)
        elif not keep_space:
            text = text.replace(" ", "")
        return [[token.id for token in model.tokenize(word)] for word in shown(text).split(of_byte[10])]

    return encode


def _library_encoder(tokenizer_file: str) -> ChunkEncoder:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    exact = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items() if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]

    def singly(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        each = [x.ids for x in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        length = np.fromiter(map(len, each), np.int64, len(each))
        return np.fromiter(chain.from_iterable(each), np.int64, int(length.sum())), length

    def joined(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Texts never merge across a special token, so one between chunks tells their ids apart.
        mark, content = exact[0]
        text = content.join(chunks)
        if text.count(content) != len(chunks) - 1:
            return singly(chunks)
        ids = np.array([*tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, mark], np.int64)
        return ids[ids != mark], np.diff(np.flatnonzero(ids == mark), prepend=-1) - 1

    of_words = _word_encoder(tokenizer)

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        is_word = np.array([of_words is not None and c.removeprefix(" ").isalpha() for c in chunks])
        words, others = ([chunks[i] for i in np.flatnonzero(chosen).tolist()] for chosen in (is_word, ~is_word))
        groups = [(joined if exact else singly)(others[k : k + JOINED]) for k in range(0, len(others), JOINED)]
        for k in range(0, len(words), JOINED):
            each = of_words(words[k : k + JOINED])
            groups.append((np.array([*chain.from_iterable(each)], np.int64), np.array([*map(len, each)], np.int64)))
        ids, length = (np.concatenate(side) for side in zip(*groups))
        # Back to the order in which the chunks came.
        place = np.argsort(np.concatenate([np.flatnonzero(~is_word), np.flatnonzero(is_word)]))
        return gather(ids, (np.cumsum(length) - length)[place], length[place]), length[place]

    return ChunkEncoder(encode, ends=ENDS)
