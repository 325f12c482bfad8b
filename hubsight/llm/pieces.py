"""Encoding and decoding with a SentencePiece model whose pieces were made by merging.

Such a model joins neighbouring symbols, best score first, until no pair makes
a piece.  The same pieces are found here from left to right: take the longest
piece that starts at a position, go on if merging it together with the piece
before it gives these two again, else try a shorter one, and step back when
none is left.  A sequence in which all neighbours pass that test is the one
that merging arrives at, so a position from which no way leads on can be marked
for good, and every position is left at most once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from hubsight.llm.bpe import REMEMBERED, Remembered
from hubsight.llm.columns import others

#: What stands for a blank inside pieces.
BLANK = "▁"
#: Longest stretch of text whose ids a Python worker remembers.
LONGEST_REMEMBERED = 40
#: Choices after a piece remembered by a Python worker before it starts afresh.
CHOICES = 500_000
#: Documents handed back to Spark at a time.
ROWS = 250


class Recent(Remembered):
    """Results that outlast a fresh start if they are asked for again before the next, as those of frequent words are."""

    def __init__(self, function: Callable[[str], bytes], longest: int):
        super().__init__(function, longest)
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class PieceCodec:
    """Encoder and decoder for the content of a model file.

    The model must be of the merging kind, leave characters as they are, and
    spell unknown ones as bytes; any other is refused.
    """

    def __init__(self, model: bytes):
        self.model = model
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds, training, rules = spec.SentencePiece, spec.trainer_spec, spec.normalizer_spec
        if (training.model_type != training.BPE or not training.byte_fallback or training.treat_whitespace_as_suffix
                or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces
                or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces)):
            raise ValueError("only merging models with byte fallback and unchanged characters are supported")
        self.before = BLANK if rules.add_dummy_prefix else ""
        self.limits = [np.array([i], "<u4").tobytes() for i in (training.bos_id, training.eos_id)]
        normal = [(i, p.piece, p.score) for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL]
        self.scores = {piece: score for _, piece, score in normal}
        self.ids = {piece: i for i, piece, _ in normal}
        self.byte_ids = {int(p.piece[1:-1], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        #: The bytes that each id stands for; none for control ids.
        self.spelled = [b""] * len(spec.pieces)
        for piece, i in self.ids.items():
            self.spelled[i] = piece.replace(BLANK, " ").encode()
        self.after_blank = {i for piece, i in self.ids.items() if piece.startswith(BLANK)}
        for byte, i in self.byte_ids.items():
            self.spelled[i] = bytes([byte])
        self.spelled[training.unk_id] = training.unk_surface.encode()
        self.automaton = ahocorasick.Automaton()
        for piece in self.scores:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.reach = max(map(len, self.scores))
        self.stretch = self._stretches()
        self.known = Recent(self._encoded, LONGEST_REMEMBERED)
        self.packed = Remembered(self._packed, 2 * LONGEST_REMEMBERED)
        self.choices: dict[tuple[str, str], str] = {}
        self.beginnings: dict[str, str] = {}

    def __reduce__(self):
        return PieceCodec, (self.model,)

    def _stretches(self) -> re.Pattern:
        """Pattern of the parts of a text that no piece reaches across; they can be encoded one by one."""
        joined = set("".join(piece for piece in self.scores if len(piece) > 1))
        alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in joined)
        if any(re.search(f"[^{BLANK}]{BLANK}", piece) for piece in self.scores):
            return re.compile("(?s:.+)")
        return re.compile(f"{BLANK}*[^{BLANK}{alone}]+|{BLANK}+" + (f"|[{alone}]" if alone else ""))

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging: the best score first, of equal ones the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _chosen(self, last: str, piece: str) -> str:
        """The longest beginning of ``piece`` that merging leaves apart from the piece before it; empty if none is."""
        begin = piece
        while piece and self._merged(last + piece) != [p for p in (last, piece) if p]:
            piece = self._shorter(piece)
        if len(self.choices) >= CHOICES:
            self.choices.clear()
        self.choices[last, begin] = piece
        return piece

    def _shorter(self, piece: str) -> str:
        """The longest piece that begins this one; empty if there is none."""
        if piece not in self.beginnings:
            self.beginnings[piece] = next((piece[:n] for n in range(len(piece) - 1, 0, -1) if piece[:n] in self.scores), "")
        return self.beginnings[piece]

    def _longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position, else the character there."""
        end, piece = next(self.automaton.iter_long(text[at:at + self.reach]), (-1, ""))
        return piece if piece and end + 1 == len(piece) else text[at:at + 1]

    def split(self, text: str) -> list[str]:
        """Pieces of a text in which blanks are marked already; an unknown character is a piece of its own."""
        # One pass gives the longest pieces that follow each other; where the way leaves them, they are looked up.
        longest = {end - len(piece): piece for end, piece in self.automaton.iter_long(text)}
        size, failed, known = len(text), None, self.choices.get
        path, last, at = [], "", 0
        candidate = longest.get(-1) or self._longest(text, 0)
        while at < size:
            piece = known((last, candidate))
            if piece is None:
                piece = self._chosen(last, candidate)
            end = at + len(piece)
            if not piece:
                failed = failed or bytearray(size // 8 + 1)
                failed[at >> 3] |= 1 << (at & 7)
                candidate = self._shorter(last)
                at -= len(path.pop())
                last = path[-1] if path else ""
            elif failed and failed[end >> 3] >> (end & 7) & 1:
                candidate = self._shorter(piece)
            else:
                path.append(piece)
                last, at = piece, end
                candidate = longest.get(at - 1) or self._longest(text, at)
        return path

    def _encoded(self, text: str) -> bytes:
        """Ids of a stretch of text as little-endian 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, self.split(text)))

    def _packed(self, piece: str) -> bytes:
        """Ids of a piece, or of the bytes of an unknown character."""
        ids = [self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()]
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text between the ids for begin and end, as little-endian 32-bit integers."""
        marked = self.before + text.replace(" ", BLANK) if text else ""
        return b"".join([self.limits[0], *map(self.known.__getitem__, self.stretch.findall(marked)), self.limits[1]])

    def decode(self, tokens: bytes) -> str:
        """Text of encoded ids; a byte that fits no character becomes the replacement character."""
        ids = np.frombuffer(tokens, "<u4").tolist()
        spelled = b"".join(map(self.spelled.__getitem__, ids))
        if self.before and next(filter(self.spelled.__getitem__, ids), None) in self.after_blank:
            spelled = spelled[1:]
        try:
            return spelled.decode()
        except UnicodeDecodeError:
            return "".join("�" if "\udc80" <= c <= "\udcff" else c for c in spelled.decode(errors="surrogateescape"))


def encode(docs: DataFrame, model: bytes, text_col: str = "text", read_back: bool = False) -> DataFrame:
    """Replace a text by ``n_tokens`` and ``tokens``, its ids as little-endian 32-bit integers.

    Begin and end ids are included, so a null or empty text has two ids.  With
    ``read_back`` the column ``decoded`` holds the text decoded from them.
    Other input columns stay, but for those named like a result; repeated rows
    are encoded alike.
    """
    codec = PieceCodec(model)
    added = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
    if read_back:
        added = added.add("decoded", T.StringType())
    kept = docs.select(docs[f"`{text_col}`"], *others(docs, [text_col, *added.names]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                texts, *rest = batch.slice(start, ROWS).columns
                tokens = [codec.encode(t.as_py() or "") for t in texts]
                results = [pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary())]
                if read_back:
                    results.append(pa.array(map(codec.decode, tokens), pa.string()))
                yield pa.RecordBatch.from_arrays([*rest, *results], [*batch.schema.names[1:], *added.names])

    return kept.mapInArrow(encoded, T.StructType([*kept.schema.fields[1:], *added.fields]))


def decode(rows: DataFrame, model: bytes) -> DataFrame:
    """Replace ``tokens`` by ``decoded``, their text; null where these are null."""
    codec = PieceCodec(model)
    kept = rows.select("tokens", *others(rows, ["tokens", "decoded"]))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                tokens, *rest = batch.slice(start, ROWS).columns
                texts = pa.array((codec.decode(t.as_py()) if t.is_valid else None for t in tokens), pa.string())
                yield pa.RecordBatch.from_arrays([*rest, texts], [*batch.schema.names[1:], "decoded"])

    return kept.mapInArrow(decoded, T.StructType([*kept.schema.fields[1:], T.StructField("decoded", T.StringType())]))
