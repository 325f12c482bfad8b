"""BPE encoding and decoding as bounded-memory transducers.

Encoding reads a pre-token symbol by symbol.  For every prefix exactly one
token can end it: the one that BPE would also choose if the text ended there,
recognised by its seam with the token before it.  A token is at most as long
as the longest in the merge list, so what follows can only attach to the last
``lookahead`` prefixes; once those share an ancestor, all tokens up to it are
final and are emitted.  Memory depends on the merge list, not on the text.

Decoding turns token ids into bytes and feeds them to an incremental UTF-8
decoder, which holds back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from hubsight.llm.columns import others

#: Words and token seams remembered by a Python worker before it starts afresh.
REMEMBERED = 200_000
#: Documents handed back to Spark at a time.
ROWS = 250
#: A character beyond the last Latin letter that all versions of Unicode treat alike.
BEYOND_LATIN = re.compile("[^\0-\u024f]")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: itself if printable in Latin-1, else one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in plain else next(spare)) for b in range(256)}


def listed_classes(pattern: str) -> re.Pattern:
    """A pattern with its classes of letters, digits and blanks written out, for the faster ``re`` module.

    Characters from U+10000 on belong to no class there.
    """
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x10000))))

    def listed(name: re.Match) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"[{name[0]}]+", every))
    return re.compile(re.sub(r"\\p\{\w+\}|\\s", listed, pattern))


class Remembered(dict):
    """Results of a function for short strings, a bounded number of them."""

    def __init__(self, function: Callable[[str], tuple[int, ...]], longest: int):
        super().__init__()
        self.function, self.longest = function, longest

    def __missing__(self, key: str) -> tuple[int, ...]:
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Transducer:
    """Encoder and decoder for a tokenizer file with a BPE model, given as its JSON text."""

    def __init__(self, definition: str):
        self.definition = definition
        spec = json.loads(definition)
        model = spec["model"]
        self.ids = model["vocab"]
        self.suffix = model["end_of_word_suffix"] or ""
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.pattern = listed_classes(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        #: Symbols after which a token can't change any more, beside what follows it.
        self.lookahead = max(len(self._symbols(t)) for t in self.ids)
        self.bytes = byte_characters()
        self.words = Remembered(self._word, self.lookahead)
        self.spelled = Remembered(self._spelled, self.lookahead)
        self.seams: dict[tuple[str, str], bool] = {}
        self.origins: dict[str, tuple[int, str, str] | None] = {}

    def __reduce__(self):
        return Transducer, (self.definition,)

    def _symbols(self, token: str) -> list[str]:
        """Characters of a token, the word end joined to the last."""
        if self.suffix and token.endswith(self.suffix) and token != self.suffix:
            body = token[:-len(self.suffix)]
            return [*body[:-1], body[-1] + self.suffix]
        return list(token)

    def _origin(self, token: str) -> tuple[int, str, str] | None:
        """The last merge that makes a token: rank, left and right part; rank -1 for a single symbol.

        None if BPE never arrives at the token from its own symbols.
        """
        if token not in self.origins:
            parts, last = self._symbols(token), (-1, "", "")
            while len(parts) > 1:
                rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.ranks):
                    break
                last = rank, parts[at], parts[at + 1]
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.origins[token] = last if len(parts) == 1 else None
        return self.origins[token]

    def _seam(self, left: str, right: str) -> bool:
        """Whether BPE leaves the border between two neighbouring tokens alone.

        The merges that made them are undone, latest first.  Whenever a pair
        stood at the border, its own merge must not have been due before the
        merge that took one side of it away; of equal merges the left is due first.
        """
        key = left, right
        if key not in self.seams:
            if len(self.seams) >= REMEMBERED:
                self.seams.clear()
            due, holds = len(self.ranks), True
            while holds:
                holds = self.ranks.get((left, right), len(self.ranks)) >= due
                a, b = self._origin(left), self._origin(right)
                if not holds or a[0] < 0 and b[0] < 0:
                    break
                if a[0] > b[0]:
                    due, left = a[0], a[2]
                else:
                    due, right = b[0] + 1, b[1]
            self.seams[key] = holds
        return self.seams[key]

    def _last(self, text: str, base: int, end: int, known: dict[int, tuple[str, int] | None]) -> tuple[str, int] | None:
        """The token that ends a prefix, and where it starts; ``text`` holds the symbols from ``base`` on.

        Longer tokens are tried first, and earlier prefixes looked at only
        where a token would follow them.  None if the prefix does not go on
        from the tokens emitted so far; the text can't pass through it then.
        """
        if end not in known:
            known[end] = None
            for start in range(max(base, end - self.lookahead), end):
                token = text[start - base:end - base]
                if end - base == len(text) and self.at_end:
                    token += self.suffix
                if token in self.ids:
                    before = self._last(text, base, start, known)
                    if before and (not before[0] or self._seam(before[0], token)):
                        known[end] = token, start
                        break
        return known[end]

    def _path(self, text: str, base: int, end: int, known: dict[int, tuple[str, int]]) -> list[str]:
        path = []
        while end > base:
            token, end = self._last(text, base, end, known)
            path.append(token)
        return path[::-1]

    def stream(self, pieces: Iterable[str]) -> Iterator[str]:
        """Tokens of one pre-token that arrives in pieces, each as soon as no later symbol can change it."""
        base, text, known = 0, "", {0: ("", 0)}
        self.at_end = False
        for piece in pieces:
            text += piece
            if len(text) < 4 * self.lookahead:
                continue
            # The last symbol waits, for it may be the one that ends the word.
            end = base + len(text) - 1
            ends = set(range(end - self.lookahead + 1, end + 1))
            while len(ends) > 1:
                top = max(ends)
                ends.remove(top)
                ends.add(self._last(text, base, top, known)[1])
            stable = ends.pop()
            yield from self._path(text, base, stable, known)
            text, base, known = text[stable - base:], stable, {stable: known[stable]}
        self.at_end = True
        known.pop(base + len(text), None) if text else None
        yield from self._path(text, base, base + len(text), known)

    def _prefix(self, text: str, end: int, known: dict[int, tuple[str, int] | None], suffix: str = "") -> tuple[str, int] | None:
        """``_last`` for a text that is all there, without its bookkeeping."""
        ids = self.ids
        for start in range(end - self.lookahead if end > self.lookahead else 0, end):
            token = text[start:end] + suffix
            if token in ids:
                before = known[start] if start in known else self._prefix(text, start, known)
                if before:
                    left = before[0]
                    holds = not left or self.seams.get((left, token))
                    if holds or holds is None and self._seam(left, token):
                        known[end] = found = token, start
                        return found
        known[end] = None
        return None

    def _short(self, text: str) -> tuple[int, ...]:
        """Ids of a pre-token too short for any of it to be emitted early; the same search as in ``stream``."""
        end, path, known = len(text), [], {0: ("", 0)}
        if end:
            self._prefix(text, end, known, self.suffix)
        while end:
            token, end = known[end]
            path.append(self.ids[token])
        return tuple(path[::-1])

    def _spelled(self, text: str) -> tuple[int, ...]:
        """Ids of a pre-token given as the characters that stand for its bytes."""
        step = 2 * self.lookahead
        if len(text) <= step:
            return self._short(text)
        return tuple(self.ids[t] for t in self.stream(text[i:i + step] for i in range(0, len(text), step)))

    def _word(self, word: str) -> tuple[int, ...]:
        plain = word.isascii() and word.isprintable()
        return self._spelled(word if plain else "".join(map(self.bytes.__getitem__, word.encode())))

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _specials(self):
        return regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it are those tokens."""
        ids: list[int] = []
        for i, part in enumerate(self._specials.split(text) if self._specials else [text]):
            if i % 2:
                ids.append(self.special[part])
                continue
            if BEYOND_LATIN.search(part):
                # Which characters are letters depends on the Unicode version, so here the library splits the text.
                part = self.library.normalizer.normalize_str(part)
                for spelled, _ in self.library.pre_tokenizer.pre_tokenize_str(part):
                    ids.extend(self.spelled[spelled])
                continue
            words = self.pattern.findall(unicodedata.normalize("NFC", part).lower())
            ids.extend(chain.from_iterable(map(self.words.__getitem__, words)))
        return np.array(ids, np.int32)

    @cached_property
    def _readable(self) -> list[bytes]:
        """The bytes of each token id, with a blank after a word or a special token."""
        back, end = {c: b for b, c in self.bytes.items()}, self.suffix
        table = [b""] * (max(self.tokens) + 1)
        for i, token in self.tokens.items():
            if token in self.special:
                table[i] = token.encode() + b" "
            elif end and token.endswith(end):
                table[i] = bytes(back[c] for c in token[:-len(end)]) + b" "
            else:
                table[i] = bytes(back[c] for c in token)
        return table

    def decode(self, ids: Iterable[int]) -> str:
        """Readable text: some tokens' bytes at a time through an incremental decoder, a blank at each end of a word."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        return "".join(decoder.decode(b"".join(map(self._readable.__getitem__, some))) for some in batched(ids, 4096)
                       ) + decoder.decode(b"", True)

    def names(self, ids: Iterable[int]) -> str:
        """The tokens themselves with blanks between, which is how a tokenizer file without a decoder shows ids."""
        return " ".join(map(self.tokens.__getitem__, ids))


def encode(docs: DataFrame, definition: str, text_col: str = "text", read_back: bool = False) -> DataFrame:
    """Replace a text by ``token_ids``; a null text has none.

    With ``read_back`` the ids are decoded in the same pass: ``decoded`` is
    their text, ``named`` the tokens as the vocabulary spells them.  Other
    input columns stay, but for those named like a result.
    """
    transducer = Transducer(definition)
    names = ["token_ids", *(["decoded", "named"] if read_back else [])]
    kept = docs.select(docs[f"`{text_col}`"], *others(docs, [text_col, *names]))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                texts, *rest = batch.slice(start, ROWS).columns
                ids = [transducer.encode(t.as_py() or "") for t in texts]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                results = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))]
                if read_back:
                    lists = [i.tolist() for i in ids]
                    results += [pa.array(map(read, lists), pa.string()) for read in (transducer.decode, transducer.names)]
                yield pa.RecordBatch.from_arrays([*rest, *results], [*batch.schema.names[1:], *names])

    added = [T.StructField(n, T.ArrayType(T.IntegerType()) if n == "token_ids" else T.StringType()) for n in names]
    return kept.mapInArrow(encoded, T.StructType([*kept.schema.fields[1:], *added]))


def decode(rows: DataFrame, definition: str) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null where these are null."""
    transducer = Transducer(definition)

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return pa.array([transducer.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in lists], pa.string())

    return rows.select(*others(rows, ["decoded"]), decoded("token_ids").alias("decoded"))
