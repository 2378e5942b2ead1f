"""Removal of repeated passages with suffix arrays.

Every byte of a text that is covered by a string of ``LENGTH`` bytes which also starts in
a document with a smaller id is removed. Strings are judged on the texts as given.

A string is represented by its anchor: the run of ``ANCHOR`` bytes inside it with the
smallest hash. Neighbouring strings mostly share their anchor, and equal strings always
have the same one. The job first finds the anchors that more than one document holds, by
exchanging their hashes alone. Then the strings around those anchors meet by hash, and a
suffix array of each bucket shows which are equal: two-stage sorting sorts only suffixes
that do not exceed their successor and induces the others by scans over the first-byte
buckets; adjacent suffixes with a common prefix of ``LENGTH`` bytes are equal strings.

Copies met within one batch of a task are settled there, and only one of them is sent on, so
a passage that very many documents share adds one entry per batch to its bucket.

A null text counts as empty. Texts shorter than ``LENGTH`` bytes stay whole. A document
without an id neither loses text nor makes others lose it; rows of one id do not count as
smaller than each other. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourglass.llm.textscan import mix_bits, text_bytes
from hourglass.runtime import ship_package

LENGTH = 50
ANCHOR = 24
WINDOW = LENGTH - ANCHOR + 1
SLICE = 1 << 20
BUCKET_BYTES = 16 << 20
LEAST_BUCKETS = 256

_CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64(63)
_HALF = np.uint64(2**32 - 1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, _PLACE)]), dtype=np.uint64)


def anchored_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: first start, last start, anchor hash."""
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    powers = _powers(17)
    for base in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, SLICE):
        stop = min(base + SLICE, int(offsets[-1]) - LENGTH + 1)
        h = {1: _CODES[data[base:stop + LENGTH - 1]]}
        for n in (1, 2, 4, 8):
            h[2 * n] = h[n][:-n] + h[n][n:] * powers[n]
        grams = mix_bits(h[16][:len(h[16]) - 8] + h[8][16:] * powers[16])
        # The low bits tell where in a window of fewer than 64 places the minimum lies.
        places = np.arange(len(grams), dtype=np.uint64)
        low = (grams & ~_POSITION) | (places & _POSITION)
        for n in (1, 2, 4, 8):
            low = np.minimum(low[:-n], low[n:])
        low = np.minimum(low[:len(low) - (WINDOW - 16)], low[WINDOW - 16:])
        anchor = (places[:len(low)] + ((low - places[:len(low)]) & _POSITION)).astype(np.int64)
        ends = offsets[np.searchsorted(offsets, base, "right"):np.searchsorted(offsets, stop + LENGTH)] - base
        crossing = (ends[:, None] - np.arange(1, LENGTH)).ravel()
        anchor[crossing[(crossing >= 0) & (crossing < len(anchor))]] = -1
        first = np.flatnonzero(np.diff(anchor, prepend=-2))
        last = np.append(first[1:], len(anchor)) - 1
        real = anchor[first] >= 0
        out.append((first[real] + base, last[real] + base, low[first[real]] >> np.uint64(6)))
    return tuple(map(np.concatenate, zip(*out)))


def two_stage_sort(text: np.ndarray, depth: int = 56) -> np.ndarray:
    """All suffixes of ``text`` in order of their first ``depth`` bytes at least."""
    n = len(text)
    following = np.append(text[1:], 0)
    direct = text <= following
    direct[-1] = False
    sorted_directly = sort_suffixes(text, np.flatnonzero(direct), depth)
    counts, direct_counts = np.bincount(text, minlength=256), np.bincount(text[direct], minlength=256)
    ends = np.cumsum(counts)
    heads = ends - counts
    order = np.empty(n, np.int64)
    done = 0
    for byte in np.flatnonzero(direct_counts):
        order[ends[byte] - direct_counts[byte]:ends[byte]] = sorted_directly[done:done + direct_counts[byte]]
        done += direct_counts[byte]
    order[heads[text[-1]]] = n - 1
    heads[text[-1]] += 1
    for byte in np.flatnonzero(counts):
        # Suffixes of this bucket that exceed their successor were placed by earlier buckets.
        before = order[ends[byte] - counts[byte]:ends[byte]] - 1
        before = before[before >= 0]
        before = before[text[before] > byte]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, starts, sizes = np.unique(text[before], return_index=True, return_counts=True)
        for first, start, size in zip(firsts.tolist(), starts.tolist(), sizes.tolist()):
            order[heads[first]:heads[first] + size] = before[start:start + size]
            heads[first] += size
    return order


def eight_bytes(text: np.ndarray) -> np.ndarray:
    """From each place on, the next eight bytes as one big-endian number; zeros follow the end."""
    value = np.concatenate([text, np.zeros(7, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        value = (value[:len(value) - n] << np.uint64(8 * n)) | value[n:]
    return value


def sort_suffixes(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` ordered by the ``depth`` bytes that start there, eight at a time; only ties are sorted on."""
    words = np.append(eight_bytes(text), np.uint64(0))
    keys = words[places]
    order = np.argsort(keys)
    places, keys = places[order], keys[order]
    group = np.cumsum(np.diff(keys, prepend=keys[:1]) != 0)
    for at in range(8, depth, 8):
        same = np.diff(group) == 0
        tied = np.flatnonzero(np.append(same, False) | np.concatenate([[False], same]))
        if not len(tied):
            break
        keys = words[np.minimum(places[tied] + at, len(text))]
        order = np.lexsort((keys, group[tied]))
        places[tied], keys = places[tied][order], keys[order]
        new = (np.diff(keys, prepend=keys[:1]) != 0) & (np.diff(group[tied], prepend=-1) == 0)
        steps = np.zeros(len(places), np.int64)
        steps[tied] = new
        group = group + np.cumsum(steps)
    return places


def smallest_holder(text: np.ndarray, starts: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For each string of ``LENGTH`` bytes at ``starts``, the smallest ``holder`` of an equal one."""
    rank = np.full(len(text), -1, np.int64)
    rank[starts] = np.arange(len(starts))
    order = rank[two_stage_sort(text)]
    order = order[order >= 0]
    words, at = eight_bytes(text), starts[order]
    differs = np.zeros(len(at), bool)
    differs[:1] = True
    for offset in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        word = words[at + offset]
        differs[1:] |= word[1:] != word[:-1]
    groups = np.flatnonzero(differs)
    smallest = np.minimum.reduceat(holder[order], groups) if len(groups) else holder[:0]
    out = np.empty(len(starts), np.int64)
    out[order] = np.repeat(smallest, np.diff(groups, append=len(order)))
    return out


def _buckets(anchor: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor, which says nothing about the half of its hash that is sent."""
    return (mix_bits(anchor) % np.uint64(buckets)).astype(np.int64)


def pack_ids(ids: np.ndarray) -> bytes:
    """Ids as steps, lowest bytes of all first, so that ids in ascending order compress to little."""
    return np.diff(ids, prepend=np.int64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_ids(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _blobs(bucket: np.ndarray, docs: np.ndarray, columns: dict[str, np.ndarray], known: bool) -> Iterator[dict]:
    """The entries of each bucket as one row of packed arrays."""
    order = np.argsort(bucket, kind="stable")
    firsts, starts = np.unique(bucket[order], return_index=True)
    docs, columns = docs[order], {name: c[order] for name, c in columns.items()}
    for first, a, b in zip(firsts.tolist(), starts.tolist(), [*starts[1:].tolist(), len(order)]):
        yield {"bucket": first, "known": known, "docs": pack_ids(docs[a:b])} | {n: c[a:b].tobytes() for n, c in columns.items()}


def _unpacked(table: pa.Table, known: bool, kinds: dict[str, str]) -> list[np.ndarray]:
    """The ids of all entries, then their other columns."""
    rows = table.filter(pa.array(table["known"].to_numpy() == known))
    docs = np.concatenate([np.empty(0, np.int64), *(unpack_ids(x.as_buffer()) for x in rows["docs"])])
    return [docs, *(np.concatenate([np.empty(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in rows[name])])
                    for name, kind in kinds.items())]


def _per_document(docs: np.ndarray, values: list[np.ndarray], name: str) -> pa.Table:
    """One row per distinct entry of ``docs`` with its values side by side as packed 32-bit numbers."""
    order = np.argsort(docs, kind="stable")
    docs, packed = docs[order], np.stack([v[order].astype(np.uint32) for v in values], axis=1)
    starts = np.flatnonzero(np.diff(docs, prepend=~docs[:1]))
    ends = np.append(starts[1:], len(docs))
    return pa.table({"id": pa.array(docs[starts], pa.int64()),
                     name: pa.array([packed[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())})


def _send_anchors(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            first, _, anchor = anchored_runs(data, offsets)
            docs = batch["id"].to_numpy()[np.searchsorted(offsets, first, "right") - 1]
            order = np.lexsort((docs, anchor))
            docs, anchor = docs[order], anchor[order]
            fresh = np.diff(anchor, prepend=~anchor[:1]) != 0
            distinct = fresh | (np.diff(docs, prepend=~docs[:1]) != 0)
            docs, anchor, fresh = docs[distinct], anchor[distinct], fresh[distinct]
            starts = np.flatnonzero(fresh)
            counts = np.diff(starts, append=len(anchor))
            # An anchor shared within the batch is known to be; one document stands for it elsewhere.
            shared = np.repeat(counts > 1, counts)
            by_id = np.argsort(docs, kind="stable")
            docs, anchor, shared, fresh = docs[by_id], anchor[by_id], shared[by_id], fresh[by_id]
            bucket, half = _buckets(anchor, buckets), (anchor & _HALF).astype(np.uint32)
            out = [*_blobs(bucket[fresh], docs[fresh], {"anchors": half[fresh]}, False),
                   *_blobs(bucket[shared], docs[shared], {"anchors": half[shared]}, True)]
            if out:
                yield pa.RecordBatch.from_pylist(out, ANCHOR_BLOBS)
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Each document's anchors that others hold too; a few more may agree in the half that is sent."""
    docs, anchor = _unpacked(table, False, {"anchors": "u4"})
    order = np.argsort(anchor, kind="stable")
    docs, anchor = docs[order], anchor[order]
    starts = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
    counts = np.diff(starts, append=len(anchor))
    shared = np.repeat(counts > 1, counts)
    known = _unpacked(table, True, {"anchors": "u4"})
    return _per_document(np.concatenate([docs[shared], known[0]]), [np.concatenate([anchor[shared], known[1]])], "anchors")


def _flat(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of the stretches, one after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def string_prints(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of each stretch of ``data``."""
    prints, powers = np.empty(len(starts), np.uint64), _powers(LENGTH + WINDOW)
    for at in range(0, len(starts), SLICE // 64):
        part = slice(at, at + SLICE // 64)
        size = lengths[part]
        values = _CODES[data[_flat(starts[part], size)]] * powers[_flat(np.zeros(len(size), np.int64), size)]
        prints[part] = mix_bits(np.add.reduceat(values, np.cumsum(size) - size) + size.astype(np.uint64))
    return prints


def _send_strings(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            first, last, anchor = anchored_runs(data, offsets)
            text = np.searchsorted(offsets, first, "right") - 1
            lists = [np.concatenate([np.frombuffer(b.as_buffer(), "u4") for b in x.values]) for x in batch["anchors"]]
            wanted = np.concatenate([x | np.uint64(i << 32) for i, x in enumerate(lists)])
            chosen = np.isin((anchor & _HALF) | (text.astype(np.uint64) << np.uint64(32)), wanted)
            first, last, anchor, text = first[chosen], last[chosen], anchor[chosen], text[chosen]
            if not len(first):
                continue
            docs, versions = batch["id"].to_numpy()[text], batch["version"].to_numpy()[text]
            lengths = last - first + LENGTH
            prints = string_prints(data, first, lengths)
            order = np.lexsort((docs, prints))
            starts = np.flatnonzero(np.diff(prints[order], prepend=~prints[order][:1]))
            smallest = np.empty(len(first), np.int64)
            smallest[order] = np.repeat(docs[order][starts], np.diff(starts, append=len(order)))
            places = first - offsets[text]
            settled = docs > smallest
            bucket = _buckets(anchor, buckets)
            columns = {"versions": versions, "places": places.astype(np.uint32), "lengths": lengths.astype(np.uint8)}
            sent = np.flatnonzero(~settled)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            out = list(_blobs(bucket[sent], docs[sent], {n: c[sent] for n, c in columns.items()}, False))
            done = 0
            for blob in out:
                count = len(blob["lengths"])
                members = sent[done:done + count]
                blob["strings"] = data[_flat(first[members], lengths[members])].tobytes()
                done += count
            known = _blobs(bucket[settled], docs[settled], {n: c[settled] for n, c in columns.items()}, True)
            out += [blob | {"strings": b""} for blob in known]
            yield pa.RecordBatch.from_pylist(out, STRING_BLOBS)
    return run


def _repeated_spans(table: pa.Table) -> pa.Table:
    """Per document, the first and last starts of its strings that a smaller one holds too, with the text's version."""
    kinds = {"versions": "i4", "places": "u4", "lengths": "u1"}
    docs, versions, places, lengths = (c.astype(np.int64) for c in _unpacked(table, False, kinds))
    strings = _unpacked(table, False, {"strings": "u1"})[1]
    known = [c.astype(np.int64) for c in _unpacked(table, True, kinds)]
    out = [known[0]], [known[1]], [known[2]], [known[2] + known[3] - LENGTH]
    if len(docs):
        begins = np.cumsum(lengths) - lengths
        _, kept, which = np.unique(string_prints(strings, begins, lengths), return_index=True, return_inverse=True)
        holder = np.full(len(kept), np.iinfo(np.int64).max)
        np.minimum.at(holder, which, docs)
        text = strings[_flat(begins[kept], lengths[kept])]
        windows = lengths[kept] - LENGTH + 1
        starts = _flat(np.cumsum(lengths[kept]) - lengths[kept], windows)
        smallest = smallest_holder(text, starts, np.repeat(holder, windows))
        # Back from distinct strings to every document that holds them.
        counts = windows[which]
        owner = np.repeat(np.arange(len(docs)), counts)
        at = _flat((np.cumsum(windows) - windows)[which], counts)
        hit = smallest[at] < docs[owner]
        start = (places[owner] + _flat(np.zeros(len(docs), np.int64), counts))[hit]
        owner = owner[hit]
        fresh = (np.diff(start, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0)
        firsts = np.flatnonzero(fresh)
        lasts = np.append(firsts[1:], len(start)) - 1 if len(firsts) else firsts
        for column, values in zip(out, (docs[owner[firsts]], versions[owner[firsts]], start[firsts], start[lasts])):
            column.append(values)
    ids, *spans = map(np.concatenate, out)
    return _per_document(ids, spans, "spans")


def _cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        out = []
        versions = batch["version"].to_numpy().astype(np.uint32)
        for doc, version, spans, a, b in zip(batch["doc_id"].to_pylist(), versions, batch["spans"], offsets.tolist(), offsets[1:].tolist()):
            text, removed, runs = data[a:b], 0, 0
            if spans.is_valid:
                found = np.concatenate([np.frombuffer(x.as_buffer(), "u4") for x in spans.values]).reshape(-1, 3)
                pairs = found[found[:, 0] == version, 1:].astype(np.int64)
                edges = np.zeros(len(text) + 1, np.int32)
                np.add.at(edges, pairs[:, 0], 1)
                np.add.at(edges, pairs[:, 1] + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                removed, runs = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                text = text[~gone]
            out.append((doc, b - a, removed, runs, hashlib.sha256(text.tobytes()).hexdigest(), text.tobytes()))
        columns = zip(*out) if out else [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=REMAINS.names)


ANCHOR_BLOBS = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()), ("docs", pa.binary()), ("anchors", pa.binary())])
STRING_BLOBS = pa.schema([("bucket", pa.int64()), ("known", pa.bool_()),
                          *((n, pa.binary()) for n in ("docs", "versions", "places", "lengths", "strings"))])
REMAINS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept_sha256", pa.string()), ("kept", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    kinds = {pa.int64(): "long", pa.bool_(): "boolean", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{field.name} {kinds[field.type]}" for field in schema)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text).

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (maximal removed runs), ``kept_sha256`` and
    the remaining bytes, ``kept``, which may begin or end within a character.
    """
    ship_package(docs.sparkSession)
    # Texts without an id are spread by their hash. Texts of one id differ in their version.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("id"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    version = F.hash("text").alias("version")
    named = rows.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = named.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(LEAST_BUCKETS, -(-size // BUCKET_BYTES))

    sent = named.select("id", "text").mapInArrow(_send_anchors(buckets), _ddl(ANCHOR_BLOBS))
    shared = (sent.groupBy("bucket").applyInArrow(_shared_anchors, "id long, anchors binary")
              .groupBy("id").agg(F.collect_list("anchors").alias("anchors")))
    strings = (rows.join(shared, "id").select("id", "doc_id", "text", version, "anchors")
               .mapInArrow(_send_strings(buckets), _ddl(STRING_BLOBS)))
    spans = (strings.groupBy("bucket").applyInArrow(_repeated_spans, "id long, spans binary")
             .groupBy("id").agg(F.collect_list("spans").alias("spans")))
    return (rows.join(spans, "id", "left").select("doc_id", "text", version, "spans")
            .mapInArrow(_cut_spans, _ddl(REMAINS)))
