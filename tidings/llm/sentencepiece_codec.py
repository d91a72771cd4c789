"""Encodes and decodes whole batches of texts with a SentencePiece BPE model, in numpy.

Texts are cut into words, since no piece reaches across a word's start, and each
distinct word is encoded once. Words of equal length advance together: at every
character, the hashes of all substrings that end there are looked up among the
sorted hashes of the pieces. The piece that byte-pair merging would put there is
the largest that fits the piece before it; its length is the backpointer.

Two neighbouring pieces fit if undoing their merges, latest first, never shows
a pair across their border that merging would have joined earlier.
"""

from __future__ import annotations

import os
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .words import mixed, powers, text_blocks

SPACE = 0x2581
NEVER = np.int64(1) << 40
_STEP = np.uint64(0x9E3779B97F4A7C15)
_POWERS = powers(64, _STEP)
ENCODED_BYTES = 1 << 21
DECODED_TOKENS = 1 << 18
PRESENT_BITS = 20
PAIR_BITS = 20
ENDING = -2


class Pieces(NamedTuple):
    """Piece ids by sorted hash (ENDING: only the end of pieces), and per id: hash, length, merge order (-1: never merged), the two parts, bytes."""

    keys: np.ndarray
    ids: np.ndarray
    present: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    byte_ids: np.ndarray
    data: np.ndarray
    data_ends: np.ndarray
    space_runs: dict[int, int]


def find(pieces: Pieces, hashes: np.ndarray) -> np.ndarray:
    """The id of the piece with each hash, or -1. A table of the hashes' top bits spares most of the search."""
    found = np.full(len(hashes), -1)
    likely = np.flatnonzero(pieces.present[(hashes * _STEP >> np.uint64(64 - PRESENT_BITS)).view(np.int64)])
    place = np.minimum(np.searchsorted(pieces.keys, hashes[likely]), len(pieces.keys) - 1)
    found[likely] = np.where(pieces.keys[place] == hashes[likely], pieces.ids[place], -1)
    return found


def with_keys(pieces: Pieces, ids: np.ndarray) -> Pieces:
    """The same pieces, of which only ``ids`` can be found."""
    ids = ids[np.argsort(pieces.hashes[ids])]
    present = np.zeros(1 << PRESENT_BITS, bool)
    present[(pieces.hashes[ids] * _STEP >> np.uint64(64 - PRESENT_BITS)).view(np.int64)] = True
    return pieces._replace(keys=pieces.hashes[ids], ids=ids, present=present)


def with_endings(pieces: Pieces, texts: list[str]) -> Pieces:
    """The same pieces, and ENDING for every string that is no piece but ends one."""
    whole = [texts[i] for i in pieces.ids]
    longest = max(map(len, whole))
    letters = np.frombuffer("".join(t.rjust(longest) for t in whole).encode("utf-32-le"), np.uint32).reshape(-1, longest)
    endings = np.cumsum((letters[:, ::-1] + 1) * _POWERS[:longest], axis=1)
    endings = np.setdiff1d(endings[np.arange(longest) < pieces.lengths[pieces.ids][:, None]], pieces.keys)
    keys = np.concatenate([pieces.keys, endings])
    order = np.argsort(keys)
    present = pieces.present.copy()
    present[(endings * _STEP >> np.uint64(64 - PRESENT_BITS)).view(np.int64)] = True
    return pieces._replace(keys=keys[order], ids=np.append(pieces.ids, np.full(len(endings), ENDING))[order], present=present)


def fits(pieces: Pieces, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether merging keeps the border between two pieces, counting only merges earlier than ``limit``."""
    kept = np.ones(len(left), bool)
    open_ = np.arange(len(left))
    left, right, limit = left.copy(), right.copy(), limit.copy()
    while len(open_):
        joined = find(pieces, pieces.hashes[left] * _POWERS[pieces.lengths[right]] + pieces.hashes[right])
        earlier = (joined >= 0) & (pieces.order[joined] < limit)
        kept[open_[earlier]] = False
        a, b = pieces.order[left], pieces.order[right]
        going = ~earlier & ((a >= 0) | (b >= 0))
        open_, left, right, a, b = open_[going], left[going], right[going], a[going], b[going]
        undo = a > b
        limit = np.where(undo, a, b + 1)
        left, right = np.where(undo, pieces.right[left], left), np.where(undo, right, pieces.left[right])
    return kept


def fits_again(pieces: Pieces, met: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """As ``fits`` without a limit. ``met`` holds the latest answer at each pair's place, since pairs recur in many words."""
    pair = left * len(pieces.hashes) + right + 1
    place = (pair.view(np.uint64) * _STEP >> np.uint64(64 - PAIR_BITS)).view(np.int64)
    answer = met[place]
    good = (answer & 1).astype(bool)
    new = np.flatnonzero(answer >> 1 != pair)
    good[new] = fits(pieces, left[new], right[new], np.full(len(new), NEVER))
    met[place[new]] = pair[new] * 2 + good[new]
    return good


def text_hash(text: str) -> np.uint64:
    """Polynomial over the code points plus one, so that a leading NUL counts."""
    return ((np.frombuffer(text.encode("utf-32-le"), np.uint32) + 1) * _POWERS[: len(text)][::-1]).sum()


@cache
def load_pieces(path: str) -> Pieces:
    """Read a BPE model file and work out which two parts each piece is merged from; other kinds of models are an error."""
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model_format

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    if model_format.ModelProto.FromString(model.serialized_model_proto()).trainer_spec.model_type != model_format.TrainerSpec.BPE:
        raise ValueError(f"not a byte-pair model: {path}")
    count = model.get_piece_size()
    texts = [model.id_to_piece(i) for i in range(count)]
    plain = np.array([not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in range(count)])
    byte_ids = np.full(256, model.unk_id())
    data = [b""] * count
    for i, text in enumerate(texts):
        if model.is_byte(i):
            byte_ids[int(text[3:5], 16)] = i
            data[i] = bytes([int(text[3:5], 16)])
        elif plain[i]:
            data[i] = text.replace("▁", " ").encode()
    spaces = {len(t): i for i, t in enumerate(texts) if plain[i] and t and set(t) == {"▁"}}
    plain &= np.array([len(t) == 1 or set(t) != {"▁"} for t in texts])  # runs of spaces are merged apart
    if any("▁" in text[1:] for i, text in enumerate(texts) if plain[i]):
        raise ValueError("a piece of this model reaches across the start of a word")
    lengths = np.array([len(t) for t in texts])
    hashes = np.zeros(count, np.uint64)
    for i in np.flatnonzero(plain):
        hashes[i] = text_hash(texts[i])
    single = plain & (lengths == 1)
    scores = np.array([model.get_score(i) for i in range(count)])
    order = np.full(count, -1)
    merged = np.flatnonzero(plain & ~single)
    order[merged[np.argsort(-scores[merged], kind="stable")]] = np.arange(len(merged))
    left, right = np.full(count, -1), np.full(count, -1)
    ends = np.cumsum([len(d) for d in data])
    kept = single.copy()
    none = np.zeros(0, np.int64)
    bare = Pieces(none, none, none, hashes, lengths, order, left, right, byte_ids, np.frombuffer(b"".join(data), np.uint8), ends, spaces)
    pieces = with_keys(bare, np.flatnonzero(plain))  # every piece ends a merge, but only those with known parts can be parts
    for length in range(2, int(lengths[plain].max()) + 1):
        parts = with_keys(bare, np.flatnonzero(kept))
        whole = np.flatnonzero(plain & (lengths == length))
        for cut in range(1, length):
            first = np.array([text_hash(texts[i][:cut]) for i in whole], np.uint64)
            a = find(parts, first)
            b = find(parts, hashes[whole] - first * _POWERS[length - cut])
            both = np.flatnonzero((a >= 0) & (b >= 0))
            both = both[(order[a[both]] < order[whole[both]]) & (order[b[both]] < order[whole[both]])]
            good = both[fits(pieces, a[both], b[both], order[whole[both]])]
            left[whole[good]], right[whole[good]] = a[good], b[good]
            kept[whole[good]] = True
    return with_endings(with_keys(bare, np.flatnonzero(kept)), texts)


def encode_words(pieces: Pieces, met: np.ndarray, chars: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of words (one row of code points each, filled up to equal length), in order, and how many each has.

    A character without a piece gives -1 minus its code point.
    """
    count, length = chars.shape
    before = np.zeros((length + 1, count), np.uint64)
    last = np.zeros((length + 1, count), np.int64)
    back = np.zeros((length + 1, count), np.int64)
    for end in range(1, length + 1):
        before[end] = before[end - 1] * _STEP + (chars[:, end - 1] + 1)
        last[end], back[end] = -1 - chars[:, end - 1].astype(np.int64), 1
        open_ = np.arange(count)  # the words in which a piece may still end here that is longer than those tried
        for size in range(1, end + 1):
            piece = find(pieces, before[end, open_] - before[end - size, open_] * _POWERS[size])
            hit, found = open_[piece >= 0], piece[piece >= 0]
            if end > size:
                previous = last[end - size, hit]
                bound = np.flatnonzero(previous >= 0)
                good = np.ones(len(hit), bool)
                good[bound] = fits_again(pieces, met, previous[bound], found[bound])
                hit, found = hit[good], found[good]
            last[end, hit], back[end, hit] = found, size
            open_ = open_[piece != -1]
            if not len(open_):
                break
    tokens = np.zeros((count, length), np.int64)
    used = np.zeros((count, length), bool)
    at = lengths.copy()
    every = np.arange(count)
    while len(every):
        tokens[every, at[every] - 1], used[every, at[every] - 1] = last[at[every], every], True
        at[every] -= back[at[every], every]
        every = every[at[every] > 0]
    return tokens[used], used.sum(axis=1)


def encode_run(pieces: Pieces, length: int) -> list[int]:
    """Tokens of a run of spaces: the leftmost two neighbours that make a piece are merged first."""
    parts, at = [1] * length, 0
    while at < len(parts) - 1:
        if parts[at] + parts[at + 1] in pieces.space_runs:
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            at = max(at - 1, 0)
        else:
            at += 1
    return [pieces.space_runs[n] for n in parts]


def gathered(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Indices ``start, start + 1, ...`` of every run, one run after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def with_bytes(pieces: Pieces, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spell characters without a piece by their UTF-8 bytes."""
    unknown = np.flatnonzero(tokens < 0)
    if not len(unknown):
        return tokens, counts
    points = -1 - tokens[unknown]
    sizes = np.ones(len(tokens), np.int64)
    sizes[unknown] += (points > 0x7F).astype(int) + (points > 0x7FF) + (points > 0xFFFF)
    owners = np.repeat(np.arange(len(counts)), counts)
    out = np.repeat(tokens, sizes)
    spelled = np.frombuffer(points.astype(np.uint32).tobytes().decode("utf-32-le").encode(), np.uint8)
    out[out < 0] = pieces.byte_ids[spelled]
    return out, np.bincount(np.repeat(owners, sizes), minlength=len(counts))


def encode(pieces: Pieces, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts one after the other, and how many each text has; null reads as empty."""
    all_tokens, all_counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    # words met so far: sorted hashes, and where their tokens lie in the store
    known, known_start, known_count, store = np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    met = np.zeros(1 << PAIR_BITS, np.int64)
    for block in text_blocks(texts, ENCODED_BYTES):
        chars = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32)
        bounds = np.append(0, np.cumsum((block.data & 0xC0) != 0x80))[block.offsets]
        full = np.diff(bounds) > 0
        chars = np.insert(np.where(chars == 32, SPACE, chars), bounds[:-1][full], SPACE)  # every text begins with a space
        first = (bounds[:-1] + np.cumsum(full) - full)[full]
        space = chars == SPACE
        after = np.append(space[1:], True)
        after[first[1:] - 1] = True
        final = np.zeros(len(chars), bool)  # the last character of each text
        final[np.append(first[1:], len(chars))[: len(first)] - 1] = True
        begins = np.flatnonzero(space & (~after | final))
        edge = space & np.insert(~space[:-1], 0, True)[: len(chars)]
        edge[first] = True
        edges = np.flatnonzero(edge)
        ends = np.append(edges, len(chars))[np.searchsorted(edges, begins, side="right")]
        extra = begins - edges[np.searchsorted(edges, begins, side="right") - 1]
        lengths = ends - begins
        place = np.arange(len(chars))
        hashes = np.zeros(0, np.uint64)
        if len(begins):
            spread = powers(int(lengths.max()), _STEP)
            inside = gathered(begins, lengths)
            starts = np.cumsum(lengths) - lengths
            hashes = mixed(np.add.reduceat(chars[inside] * spread[place[: len(inside)] - np.repeat(starts, lengths)], starts) + lengths.astype(np.uint64))
        distinct, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(known, distinct)
        new = np.flatnonzero((place == len(known)) | (np.append(known, np.uint64(0))[place] != distinct))
        start, count, parts, stored = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64), [store], len(store)
        # the few long words are filled up to a common length; what follows a character never changes how it is reached
        sizes_of = lengths[sample[new]]
        widths = np.where(sizes_of <= 12, sizes_of, -(-sizes_of // 8) * 8)
        for width in np.unique(widths):
            same = np.flatnonzero(widths == width)
            inside = np.arange(width) < sizes_of[same][:, None]
            letters = np.where(inside, chars[np.where(inside, begins[sample[new[same]]][:, None] + np.arange(width), 0)], 0)
            tokens, sizes = encode_words(pieces, met, letters, sizes_of[same])
            start[same], count[same] = stored + np.cumsum(sizes) - sizes, sizes
            parts.append(tokens)
            stored += len(tokens)
        store = np.concatenate(parts)
        known = np.concatenate([known, distinct[new]])
        order = np.argsort(known, kind="stable")
        known, known_start, known_count = known[order], np.concatenate([known_start, start])[order], np.concatenate([known_count, count])[order]
        place = np.searchsorted(known, distinct)
        token_start, token_count = known_start[place], known_count[place]
        # spaces before the one that begins a word are a run; that one joins it if it stayed alone
        alone = (extra > 0) & (store[token_start[word]] == pieces.space_runs[1]) if len(word) else np.zeros(0, bool)
        runs, run = np.unique(extra + alone, return_inverse=True)
        encoded = [encode_run(pieces, int(n)) for n in runs]
        run_count = np.array([len(r) for r in encoded], np.int64)
        run_start = len(store) + np.cumsum(run_count) - run_count
        every = np.concatenate([store, *[np.array(r, np.int64) for r in encoded]])
        starts = np.column_stack([run_start[run], token_start[word] + alone]).ravel()
        counts = np.column_stack([run_count[run], token_count[word] - alone]).ravel()
        owner = np.flatnonzero(full)[np.searchsorted(first, begins, side="right") - 1]
        per_text = np.bincount(owner, weights=counts.reshape(-1, 2).sum(axis=1), minlength=len(full)).astype(np.int64)
        tokens, per_text = with_bytes(pieces, every[gathered(starts, counts)], per_text)
        all_tokens.append(tokens.astype(np.int32))
        all_counts.append(per_text)
    return np.concatenate(all_tokens), np.concatenate(all_counts)


def decode(pieces: Pieces, tokens: np.ndarray, counts: np.ndarray) -> list[str]:
    """The texts of consecutive runs of piece ids. Bytes that form no character become U+FFFD."""
    sizes = np.diff(pieces.data_ends, prepend=0)
    bounds = np.append(0, np.cumsum(counts))
    texts: list[str] = []
    while len(texts) < len(counts):  # some texts at a time, so that memory stays bounded
        row = len(texts)
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + DECODED_TOKENS, side="right")) - 1)
        part = tokens[bounds[row] : bounds[stop]]
        data = pieces.data[gathered(pieces.data_ends[part] - sizes[part], sizes[part])].tobytes()
        ends = np.append(0, np.cumsum(sizes[part]))[bounds[row : stop + 1] - bounds[row]]
        whole = (data[a:b] for a, b in zip(ends[:-1], ends[1:]))
        texts += [(t[1:] if t.startswith(b" ") else t).decode(errors="replace") for t in whole]
    return texts


def with_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``tokens``, the piece ids of each text under the model.

    The same ids as the model's own encoder gives. Null and empty texts have no
    tokens. Other columns are kept; one named ``tokens`` is replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("array<int>")
    def tokens(texts: pa.Array) -> pa.Array:
        ids, counts = encode(pieces.value, texts)
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))

    return docs.withColumn("tokens", tokens("text"))


def with_decoded(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's ``tokens``; null tokens read as none."""
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("string")
    def decoded(tokens: pa.Array) -> pa.Array:
        counts = np.diff(tokens.offsets.to_numpy())
        return pa.array(decode(pieces.value, tokens.flatten().to_numpy(), counts), pa.string())

    return docs.withColumn("decoded", decoded(F.coalesce("tokens", F.array().cast("array<int>"))))


def with_checked_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``tokens`` as ``with_tokens`` gives, and ``restored``: whether decoding them gives the text back.

    One Python worker a task does both, so the ids are not sent through Spark in
    between. Null texts count as empty and are restored. Columns of these names
    are replaced, others kept.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(load_pieces(model_path))

    @F.arrow_udf("tokens array<int>, restored boolean")
    def coded(texts: pa.Array) -> pa.Array:
        ids, counts = encode(pieces.value, texts)
        same = pc.equal(pa.array(decode(pieces.value, ids, counts), texts.type), texts.fill_null(""))
        tokens = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids, pa.int32()))
        return pa.StructArray.from_arrays([tokens, same], ["tokens", "restored"])

    result = coded("text")
    return docs.withColumns({"tokens": result["tokens"], "restored": result["restored"]})


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back.

    The model is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names
    unless ``model_path`` is given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_checked_tokens(docs, model_path).select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens", "restored")
