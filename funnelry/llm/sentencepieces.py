"""SentencePiece encoding and decoding with a streaming Viterbi pass.

For each position of a text the pass keeps the one piece that can end there,
with a backpointer to where it starts: a piece survives if the vocabulary's
merges would leave it standing next to its predecessor. Only the positions
within one longest piece can still be pointed at, so older ids are committed as
soon as all surviving paths meet in one boundary. The ids equal those of the
``sentencepiece`` library for a BPE vocabulary with byte fallback.

One difference keeps every text reversible: the library's space mark U+2581 in
a text is spelled in bytes, where the library would turn it into a space.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from funnelry.llm.texts import keep_for_module, map_texts

SPACE = "▁"
#: Pairs of pieces, and words of each of two generations, that a Python worker remembers at most.
REMEMBERED, REMEMBERED_WORDS = 200_000, 250_000
#: Positions between two looks for a common boundary.
LOOK = 64


class Pieces:
    """The vocabulary of a SentencePiece BPE model: ids, merge order and bytes of pieces."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(library.vocab_size())
        special = {i for i in every if library.is_control(i) or library.is_unknown(i) or library.is_unused(i)}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        plain = [i for i in every if i not in special and not library.is_byte(i)]
        self.ids = {library.id_to_piece(i): i for i in plain}
        self.order = {library.id_to_piece(i): -library.get_score(i) for i in plain}
        self.bytes = [b""] * len(every)
        for piece, i in self.ids.items():
            self.bytes[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.stands = lru_cache(REMEMBERED)(self._stands)
        self.sides = lru_cache(REMEMBERED)(self._sides)
        #: Beginnings of pieces, and whether each is a piece that merging can end with.
        self.known = {p[:n]: False for p in self.ids for n in range(1, len(p))}
        self.known |= {p: self._sides(p) is not None for p in self.ids}

    def _sides(self, piece: str) -> tuple[list, list] | None:
        """How a piece grows from its first and from its last character.

        Each side lists the parts that hold the outer character, from small to
        large, with the latest merge that the next larger part waits for.
        Merges are known by their place in the vocabulary; the earliest goes
        first, the leftmost of equals. None if merging doesn't end with the piece.
        """
        parts, waits = [*piece], [0.0] * len(piece)
        first, last = [], []
        while len(parts) > 1:
            order, i = min((self.order.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if order == np.inf:
                return None
            if i == 0:
                first.append((parts[0], max(order, waits[1])))
            if i == len(parts) - 2:
                last.append((parts[-1], max(order, waits[-2])))
            waits[i : i + 2] = [max(order, waits[i], waits[i + 1])]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*first, (piece, np.inf)], [*last, (piece, np.inf)]

    def _stands(self, left: str, right: str) -> bool:
        """Whether merging the characters of two pieces leaves the boundary between them.

        Follows the parts on both sides of the boundary as they grow. It falls
        if they make a piece that comes before what either side waits for.
        """
        ends, begins = self.sides(left)[1], self.sides(right)[0]
        i = j = 0
        while True:
            (a, wait_a), (b, wait_b) = ends[i], begins[j]
            across = self.order.get(a + b, np.inf)
            if across < np.inf and across < wait_a and across <= wait_b:
                return False
            if wait_a == wait_b == np.inf:
                return True
            if wait_a <= wait_b:
                i += 1
            else:
                j += 1

    def encode_run(self, run: str) -> list[int]:
        """Ids of a run of characters that starts with its space marks, if it has any."""
        known, stands, size = self.known, self.stands, len(run)
        out: list[int] = []
        done = 0
        #: For the last positions, by position: the piece that ends there and where it starts.
        ends: dict[int, tuple[str, int]] = {0: ("", -1)}
        for start in range(size):
            if (path := ends.get(start)) is None:
                continue
            before = path[0]
            for end in range(start + 1, size + 1):
                piece = run[start:end]
                whole = known.get(piece)
                if whole is None:
                    break
                if whole and end not in ends and (before not in known or stands(before, piece)):
                    ends[end] = (piece, start)
            if run[start] not in known:
                ends[start + 1] = (run[start], start)
            if start % LOOK == LOOK - 1:
                done = self._commit(ends, done, [i for i in ends if i > start], out)
        self._commit(ends, done, [size], out)
        return out

    def _commit(self, ends: dict, done: int, alive: list[int], out: list[int]) -> int:
        """Write the ids up to the latest boundary that the paths of all ``alive`` positions share."""
        paths = set(alive)
        while len(paths) > 1:
            furthest = max(paths)
            paths.remove(furthest)
            paths.add(ends[furthest][1])
        boundary = at = paths.pop()
        found = []
        while at > done:
            piece, at = ends[at]
            found.append(piece)
        for piece in reversed(found):
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
        for i in [i for i in ends if i < boundary]:
            del ends[i]
        return boundary

    def decode(self, ids) -> str:
        """The text whose ids these are."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:].decode("utf-8", "replace")


class _Runs(dict):
    """Packed ids by run, worked out when a run is first met.

    Where no piece has two neighbouring characters of a run in a row, its ids
    meet in that boundary, and both sides are remembered on their own. When the
    memory is full, runs that aren't met again in the next round are forgotten.

    Every run is decoded when it is worked out. One that doesn't come back as it
    was isn't remembered, so ``lossy`` is set each time it is met.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.older: dict[str, bytes] = {}
        self.lossy = False
        self.neighbours = {p[i : i + 2] for p in pieces.ids for i in range(len(p) - 1)}
        self.mark = array("i", [pieces.byte_ids[b] for b in SPACE.encode()]).tobytes()

    def __missing__(self, run: str) -> bytes:
        found = self.older.get(run)
        if found is None:
            found = self._pack(run)
            if b"".join(map(self.pieces.bytes.__getitem__, memoryview(found).cast("i"))) != run.encode():
                self.lossy = True
                return found
        if len(run) <= LOOK:
            if len(self) >= REMEMBERED_WORDS:
                self.older = dict(self)
                self.clear()
            self[run] = found
        return found

    def _pack(self, run: str) -> bytes:
        if SPACE in run:
            # A space mark that stands in the text itself has no piece: it is spelled in bytes.
            return self.mark.join(self[part] if part else b"" for part in run.split(SPACE))
        marked, near = run.replace(" ", SPACE), self.neighbours
        cuts = [i for i in range(1, len(run)) if marked[i - 1 : i + 1] not in near]
        if cuts:
            return b"".join([self[run[a:b]] for a, b in zip([0, *cuts], [*cuts, len(run)])])
        return array("i", self.pieces.encode_run(marked)).tobytes()


def encoder(pieces: Pieces):
    """A function from a text to its ids as a numpy array, and whether they decode to the very text.

    No piece has a space mark behind another character, so the words of a text,
    each with the spaces before it, are encoded on their own.
    """
    known = _Runs(pieces)

    def encode(text: str) -> tuple[np.ndarray, bool]:
        if not text:
            return np.empty(0, np.int32), True
        known.lossy = False
        runs = re.findall(" *[^ ]+| +", " " + text)
        return np.frombuffer(b"".join(map(known.__getitem__, runs)), np.int32), not known.lossy

    return encode


@lru_cache(1)
def _vocabulary(model: bytes):
    """The pieces of a model and their encoder, made once per Python worker."""
    pieces = Pieces(model)
    return pieces, encoder(pieces)


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``decodes`` of every whole text.

    ``decodes`` tells whether the ids give back the very text. A null text has
    null ids and 0 tokens, an empty text no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        _, encode = _vocabulary(shared.value)
        keep_for_module(__name__, _vocabulary.cache_clear)

        def work(texts):
            made = [(None, True) if t is None else encode(t.decode()) for t in texts]
            ids, same = zip(*made) if made else ((), ())
            return {"token_ids": ids, "n_tokens": [0 if i is None else len(i) for i in ids], "decodes": same}

        return work

    return map_texts(docs, start, [("token_ids", pa.list_(pa.int32())), ("n_tokens", pa.int64()), ("decodes", pa.bool_())])


def decode_texts(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``token_ids``; null ids give a null text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        pieces, _ = _vocabulary(shared.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    kept = encoded.select("doc_id", "token_ids")
    return kept.mapInArrow(run, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, text string")
