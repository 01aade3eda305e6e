"""Score texts by an n-gram model with interpolated modified Kneser-Ney smoothing.

All that smoothing asks about an n-gram of two words or more depends on n-grams with the same
word before the last.  So n-grams are exchanged by that word, and each task has what it needs:

1. Words are counted and numbered.  Frequent words get small numbers, which compress well.
2. The training texts' n-grams are exchanged, and each range of them is stored, merged.
3. What crosses ranges is exchanged by the last word: how many different words stand before it,
   and the pairs that begin with a very frequent word, whose n-grams are dealt over several ranges.
4. To score texts, their n-grams are exchanged in the same way.  A task reads its own range of the
   model once, and sends back one sum for each text.

The shared folder must be a mounted file system (a ``file:`` path that all machines see),
since numpy maps the tables of words.  Files appear under their final name when complete, so a
task that runs twice does no harm.

Tokens are words in small ASCII letters, and one end per text.  Defined cases: a null or
empty text is its end alone.  Unseen words share what the smoothing leaves for them.  An
empty training set gives the uniform distribution over unseen words and the end.
"""

import io
import os
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import ddl, gathered, pack, range_count, ranges, release_memory, sorted_runs, unpack
from feedloom.llm.staging import stored
from feedloom.llm.texts import BASE, blocks, mixed, sums, word_hashes
from feedloom.operators.rows import broadcast_if_small
from feedloom.session import job_dir, read_table

#: Hash of the end of a text.
END = np.uint64(1)

#: Numbers of what is no word of the model: nothing (before a text's start), the start, a word that
#: no training text has.  Words are numbered from ``FIRST``.
NONE, START, UNSEEN, FIRST = range(4)

#: Words in an n-gram, if nothing else is asked for.
ORDER = 3

#: A word that stands more often than this has its n-grams dealt over several ranges.
OFTEN = 1 << 18

#: Bytes of text whose n-grams are sent together, and n-grams that are scored together.
SENT, SCORED = 12 << 20, 1 << 19

#: Log probabilities are summed as integers, so that the order of the sum doesn't matter.
UNIT = 2.0**32

WORDS = {"key": "u8", "n": "u4"}

#: How many words follow a context: all their counts, and how many follow once, twice, more often.
FOLLOWING = ["total", "once", "twice", "more"]


def squeezed(values: np.ndarray, kind: str = "u4") -> bytes:
    """Compress an array of whole numbers, byte by byte of each number."""
    x = np.ascontiguousarray(values.astype(kind, copy=False))
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def expanded(cell: bytes, kind: str = "u4") -> np.ndarray:
    n, size = int.from_bytes(cell[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(cell[8:], n * size, "zstd"), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each token, and each text's bounds in them."""
    words, bounds = word_hashes(data, offsets)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def grams_at(words: np.ndarray, bounds: np.ndarray, order: int) -> list[np.ndarray]:
    """The n-gram that ends at each token, as one array of numbers for each place."""
    grams = [words]
    for k in range(1, order):
        before = np.concatenate([np.full(1, NONE, words.dtype), grams[0][:-1]])
        before[bounds[:-1]] = START if k == 1 else NONE
        grams.insert(0, before)
    return grams


def gram_key(words: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams; a single word is its own key."""
    key = words[0].astype(np.uint64)
    for word in words[1:]:
        key = mixed(key * BASE + word.astype(np.uint64))
    return key


def merged(keys: np.ndarray, **counts: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Sum the columns over equal keys; keys come out sorted."""
    order = np.argsort(keys)
    keys = keys[order]
    runs = sorted_runs(keys)
    return keys[runs], {name: np.add.reduceat(x[order], runs) if len(runs) else x for name, x in counts.items()}


def local_folder(folder: str) -> str:
    """Path of a mounted folder from its URI."""
    parts = urlsplit(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"the language model needs a mounted shared folder, not {folder}")
    return unquote(parts.path) if parts.scheme else folder


def save(folder: str, kind: str, part: int, **arrays: np.ndarray) -> None:
    """Write arrays, in the smallest type that holds them, as ``<kind>-<name>-<part>.npy``; each file appears whole or not at all."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        draft = os.path.join(folder, f".{uuid.uuid4().hex}")
        with open(draft, "wb") as out:
            np.save(out, values.astype(np.min_scalar_type(values.max(initial=0)), copy=False))
        os.replace(draft, os.path.join(folder, f"{kind}-{name}-{part}.npy"))


def discount(n: np.ndarray, totals: dict[str, float], kind: str) -> np.ndarray:
    """What is taken off a count of 1, of 2, and of more."""
    return np.select([n == 0, n == 1, n == 2], [0, totals[f"{kind}_d1"], totals[f"{kind}_d2"]], totals[f"{kind}_d3"])


def discounts(kind: str, once: float, twice: float, thrice: float, four: float) -> dict[str, float]:
    """The three discounts from how many counts are 1, 2, 3 and 4 (Chen and Goodman)."""
    y = once / (once + 2 * twice) if once and twice else 0.5
    values = [y, 2 - 3 * y * thrice / twice if twice else 1.0, 3 - 4 * y * four / thrice if thrice else 1.5]
    return {f"{kind}_d{k}": float(min(max(d, 0.05), k - 0.05)) for k, d in enumerate(values, 1)}


def adjusted_counts(grams: list[np.ndarray], n: np.ndarray) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]]:
    """The n-grams of each length, from the longest to pairs: words, sorted keys, counts and tokens.

    The longest count as often as they stand in the texts, and so do those at a text's start; others
    count once for each different word before them.
    """
    longest, n = len(grams), n.astype(np.int64)
    for k in range(longest, 1, -1):
        keys = gram_key(grams[-k:])
        order = np.argsort(keys)
        runs = sorted_runs(keys[order])
        different = np.diff(np.append(runs, len(keys)))
        n = np.add.reduceat(n[order], runs) if len(runs) else n
        keys, grams = keys[order[runs]], [word[order[runs]] for word in grams[-k:]]
        counts = n if k == longest else np.where(grams[0] == START, n, different)
        whole = grams[0] != NONE
        yield [word[whole] for word in grams], keys[whole], counts[whole], n[whole]


def write_whole(path: str, data: bytes) -> None:
    """Write a file that appears whole or not at all."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    draft = os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}")
    with open(draft, "wb") as out:
        out.write(data)
    os.replace(draft, path)


class Model:
    """A trained model: its order, folder, number of ranges, totals, and what follows very frequent words."""

    def __init__(self, order: int, folder: str, parts: int):
        self.order, self.folder, self.parts = order, folder, parts
        self.totals: dict[str, float] = {}
        self.often = np.array([UNSEEN])
        self.shares = np.array([parts])
        self.following = {name: np.zeros(1) for name in FOLLOWING}

    def look_up(self, kind: str, keys: np.ndarray, by: np.ndarray, *names: str) -> list[np.ndarray]:
        """Stored values for each key, -1 where it is unknown; ``by`` has the hashes that tell its range."""
        asked, first, place = np.unique(keys, return_index=True, return_inverse=True)
        out = [np.full(len(asked), -1, np.int64) for _ in names]
        at = ranges(by[first], self.parts)
        order = np.argsort(at, kind="stable")
        cuts = np.searchsorted(at[order], np.arange(self.parts + 1))
        for part in np.flatnonzero(np.diff(cuts)):
            path = os.path.join(self.folder, f"{kind}-%s-{part}.npy")
            if not os.path.exists(path % "key"):
                continue
            stored_keys = np.load(path % "key", mmap_mode="r")
            if not len(stored_keys):
                continue
            rows = order[cuts[part] : cuts[part + 1]]
            found = np.minimum(np.searchsorted(stored_keys, asked[rows].astype(stored_keys.dtype)), len(stored_keys) - 1)
            known = np.flatnonzero(stored_keys[found] == asked[rows])
            for x, name in zip(out, names):
                x[rows[known]] = np.load(path % name, mmap_mode="r")[found[known]]
        return [x[place] for x in out]

    def numbered(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word and how often it stands in the training texts."""
        number, n = self.look_up("word", hashes, hashes, "number", "n")
        return np.where(number < 0, UNSEEN, number).astype(np.uint32), np.maximum(n, 0)

    def is_often(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word's n-grams are dealt over several ranges, and its place among such words."""
        place = np.minimum(np.searchsorted(self.often, words), len(self.often) - 1)
        return self.often[place] == words, place

    def routes(self, grams: list[np.ndarray]) -> np.ndarray:
        """The range of each n-gram: by the word before the last, and for very frequent ones also by the word before that."""
        often, place = self.is_often(grams[-2])
        other = np.where(grams[-3] == NONE, grams[-1], grams[-3]) if self.order > 2 else grams[-1]
        share = np.where(often, mixed(other.astype(np.uint64)) % self.shares[place].astype(np.uint64), 0).astype(np.uint64)
        return ranges(mixed(grams[-2].astype(np.uint64) * BASE + share), self.parts)

    def dealt(self, grams: list[np.ndarray], **others: np.ndarray) -> Iterator[tuple[int, dict[str, bytes]]]:
        """Cells of n-grams, and of what goes with them, for each range."""
        at = self.routes(grams)
        low = np.uint64((1 << 24) - 1)
        order = np.argsort((at << np.uint64(48)) | ((grams[-2] & low) << np.uint64(24)) | (grams[-1] & low))  # equal words in a row compress
        at = at[order]
        cuts = np.append(sorted_runs(at), len(at))
        columns = {name: x[order] for name, x in (named(grams) | others).items()}
        for a, b in zip(cuts[:-1], cuts[1:]):
            yield int(at[a]), {name: squeezed(x[a:b]) for name, x in columns.items()}

    def part(self, part: int, last: np.ndarray) -> "Part":
        path = os.path.join(self.folder, f"grams-{part}.npz")
        if not os.path.exists(path):
            return Part(self, [np.zeros(0, np.uint32)] * self.order, np.zeros(0, np.uint32), last)
        with np.load(path) as cells:
            *grams, n = [expanded(cells[name].tobytes()) for name in cells.files]
        return Part(self, grams, n, last)


def named(grams: list[np.ndarray]) -> dict[str, np.ndarray]:
    return {f"w{k}": word for k, word in enumerate(grams)}


def places(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Places of ``asked`` in sorted ``keys``; what isn't there gets the place after the last."""
    order = np.argsort(asked)  # neighbours are found faster
    in_order = asked[order]
    found = np.searchsorted(keys, in_order)
    if len(keys):
        found[keys[np.minimum(found, len(keys) - 1)] != in_order] = len(keys)
    out = np.empty(len(asked), np.int64)
    out[order] = found
    return out


class Part:
    """One range of a model's n-grams, ready to score n-grams that were sent to it and end with one of ``last``."""

    def __init__(self, model: Model, grams: list[np.ndarray], n: np.ndarray, last: np.ndarray):
        t = model.totals
        self.model, self.counts, self.contexts = model, {}, {}
        for words, keys, counts, _ in adjusted_counts(grams, n):
            k = len(words)
            self.counts[k] = keys, np.append(self.left(counts, k), 0)
            contexts, x = merged(gram_key(words[:-1]), total=counts, **{f"d{j}": c.astype(np.int64) for j, c in ((1, counts == 1), (2, counts == 2), (3, counts > 2))})
            self.contexts[k] = contexts, np.append(x["total"], 0), np.append(sum(t[f"gram{k}_d{j}"] * x[f"d{j}"] for j in (1, 2, 3)), 0)
        self.last = last
        (histories,) = model.look_up("last", last.astype(np.uint64), mixed(last.astype(np.uint64)), "n")
        histories = np.maximum(histories, 0)
        self.single = (np.maximum(histories - discount(histories, t, "histories"), 0) + t["histories_left"] / (t["words"] + 1)) / max(t["pairs"], 1)
        if not t["pairs"]:
            self.single[:] = 1 / (t["words"] + 1)

    def left(self, n: np.ndarray, k: int) -> np.ndarray:
        """Counts of n-grams of ``k`` words after the discount."""
        return np.maximum(n - discount(n, self.model.totals, f"gram{k}"), 0)

    def score(self, grams: list[np.ndarray]) -> np.ndarray:
        """The probability of each n-gram's last word after the others."""
        t, model = self.model.totals, self.model
        p = self.single[np.searchsorted(self.last, grams[-1])]
        for k in range(2, model.order + 1):
            asked = gram_key(grams[-k:])
            keys, counts = self.counts[k]
            left = counts[places(keys, asked)]
            keys, totals, kept_back = self.contexts[k]
            place = places(keys, gram_key(grams[-k:-1]))
            total, back = totals[place], kept_back[place]
            if k == 2:
                often, at = model.is_often(grams[-2])
                often = np.flatnonzero(often)
                at = at[often]
                follow = model.following
                total[often] = follow["total"][at]
                back[often] = (t["gram2_d1"] * follow["once"] + t["gram2_d2"] * follow["twice"] + t["gram2_d3"] * follow["more"])[at]
                if len(often):
                    (n,) = model.look_up("pair", asked[often], mixed(grams[-1][often].astype(np.uint64)), "n")
                    left[often] = self.left(np.maximum(n, 0), 2)
            seen = (total > 0) & (grams[-k] != NONE)
            p = np.where(seen, (left + back * p) / np.where(seen, total, 1), p)
        return p


def number_words(docs: DataFrame, text_col: str, model: Model) -> None:
    """Count the words of the texts, store their numbers, and find the very frequent ones."""
    parts, folder, limit = model.parts, model.folder, OFTEN

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ({"key": tokens(data, offsets)[0]} for batch in batches for _, _, data, offsets in blocks(batch.column(0)))
        for x in gathered(found, 4_000_000):
            keys, n = np.unique(x["key"], return_counts=True)
            yield pack(WORDS, parts, keys, key=keys, n=n)

    def store_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        x = unpack(WORDS, table)
        keys, s = merged(x["key"], n=x["n"].astype(np.int64))
        n = s["n"]
        number = np.empty(len(n), np.int64)
        number[np.argsort(-n, kind="stable")] = FIRST + np.arange(len(n)) * parts + part
        save(folder, "word", part, key=keys, number=number, n=n)
        often = np.flatnonzero(n > limit)
        rows = {"word": [None, *number[often].tolist()], "n": [int(n.sum()), *n[often].tolist()]}
        zeros = [0] * len(often)
        return pa.table({name: pa.array(x, pa.int64()) for name, x in (rows | {"words": [len(n), *zeros], "texts": [int(n[keys == END].sum()), *zeros]}).items()})

    sent = docs.select(text_col).mapInArrow(count_words, ddl(WORDS))
    rows = sent.groupBy("part").applyInArrow(store_words, "word long, n long, words long, texts long").collect()
    sizes = [row for row in rows if row.word is None]
    often = {row.word: row.n for row in rows if row.word is not None}
    if (texts := sum(row.texts for row in sizes)) > limit:
        often[START] = texts
    model.totals = {"tokens": float(sum(row.n for row in sizes)), "words": float(sum(row.words for row in sizes))}
    shares = {UNSEEN: parts} | {word: 1 + n // limit for word, n in often.items()}
    model.often = np.array(sorted(shares))
    model.shares = np.array([shares[word] for word in sorted(shares)])


def train(docs: DataFrame, text_col: str = "text", order: int = ORDER) -> Model:
    """Count the texts' n-grams of up to ``order`` words and store the model."""
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs n-grams of two words at least")
    parts = range_count(docs, text_col)
    folder = local_folder(job_dir(docs.sparkSession, "language_model"))
    model = Model(order, folder, parts)
    number_words(docs, text_col, model)
    columns = [f"w{k}" for k in range(order)] + ["n"]
    pairs = {"first": "u4", "last": "u4", "n": "u4"}
    sizes = [f"gram{k}_n{j}" for k in range(2, order + 1) for j in range(1, 5)]

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0), SENT):
                hashes, bounds = tokens(data, offsets)
                grams = grams_at(model.numbered(hashes)[0], bounds, order)
                keys = gram_key(grams)
                by_key = np.argsort(keys)
                runs = sorted_runs(keys[by_key])
                first = by_key[runs]
                rows = list(model.dealt([word[first] for word in grams], n=np.diff(np.append(runs, len(keys)))))
                yield pa.RecordBatch.from_pydict({"part": pa.array([part for part, _ in rows], pa.int32())} | {name: pa.array([cells[name] for _, cells in rows], pa.binary()) for name in columns})
                release_memory()

    def store_grams(table: pa.Table) -> pa.Table:
        release_memory()
        part = table["part"][0].as_py()
        *grams, n = [np.concatenate([expanded(cell) for cell in table[name].to_pylist()]) for name in columns]
        keys = gram_key(grams)
        by_key = np.argsort(keys)
        runs = sorted_runs(keys[by_key])
        n = np.add.reduceat(n[by_key].astype(np.int64), runs)
        grams = [word[by_key[runs]] for word in grams]
        in_order = np.argsort((grams[-2].astype(np.uint64) << np.uint64(32)) | grams[-1])
        grams, n = [word[in_order] for word in grams], n[in_order]
        file = io.BytesIO()
        np.savez(file, **{name: np.frombuffer(squeezed(x), np.uint8) for name, x in (named(grams) | {"n": n}).items()})
        write_whole(os.path.join(folder, f"grams-{part}.npz"), file.getvalue())
        counted = {}
        for words, _, counts, _ in adjusted_counts(grams, n):
            often = model.is_often(words[0])[0] if len(words) == 2 else np.zeros(len(counts), bool)
            counted |= {f"gram{len(words)}_n{j}": int((counts[~often] == j).sum()) for j in range(1, 5)}
        # the last are the pairs; of those that begin with a very frequent word, other ranges have more
        last, n_before = np.unique(words[1][~often], return_counts=True)
        first = np.concatenate([np.full(len(last), NONE), words[0][often]])
        last, n = np.concatenate([last, words[1][often]]), np.concatenate([n_before, counts[often]])
        by_last = np.argsort(last, kind="stable")
        found = pack(pairs, parts, mixed(last[by_last].astype(np.uint64)), first=first[by_last], last=last[by_last], n=n[by_last])
        out = pa.Table.from_batches([found])
        for name in sizes:
            out = out.append_column(name, pa.array([counted[name]] + [0] * (len(out) - 1), pa.int64()))
        return out

    def store_pairs(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        x = unpack(pairs, table)
        often = x["first"] != NONE
        first, last = x["first"][often], x["last"][often]
        keys = gram_key([first, last])
        by_key = np.argsort(keys)
        runs = sorted_runs(keys[by_key])
        n = np.add.reduceat(x["n"][often][by_key].astype(np.int64), runs) if len(runs) else np.zeros(0, np.int64)
        first, last = first[by_key[runs]], last[by_key[runs]]
        save(folder, "pair", part, key=keys[by_key[runs]], n=n)
        words, s = merged(np.concatenate([x["last"][~often], last]), n=np.concatenate([x["n"][~often].astype(np.int64), np.ones(len(last), np.int64)]))
        histories = s["n"]
        save(folder, "last", part, key=words, n=histories)
        firsts, follow = merged(first, total=n, once=(n == 1).astype(np.int64), twice=(n == 2).astype(np.int64), more=(n > 2).astype(np.int64))
        one = {"pairs": histories.sum(), "h": len(histories)} | {f"h{k}": (histories == k).sum() for k in range(1, 5)}
        one |= {name: sum(table[name].to_pylist()) + ((n == int(name[-1])).sum() if name.startswith("gram2_") else 0) for name in sizes}
        rows = {"word": [None, *firsts.tolist()]} | {name: [0, *follow[name].tolist()] for name in FOLLOWING} | {name: [int(v)] + [0] * len(firsts) for name, v in one.items()}
        return pa.table({name: pa.array(rows[name], pa.int64()) for name in ["word", *sums_of]})

    sums_of = [*FOLLOWING, "pairs", "h", "h1", "h2", "h3", "h4", *sizes]
    sent = docs.select(text_col).mapInArrow(count_grams, "part int, " + ", ".join(f"{name} binary" for name in columns))
    found = sent.groupBy("part").applyInArrow(store_grams, ", ".join([ddl(pairs), *[f"{name} long" for name in sizes]]))
    kept = found.groupBy("part").applyInArrow(store_pairs, ", ".join(f"{name} long" for name in ["word", *sums_of]))
    rows = {row["word"]: row for row in kept.groupBy("word").agg(*[F.sum(name).alias(name) for name in sums_of]).collect()}
    t = model.totals
    t |= {name: float(rows[None][name] if None in rows else 0) for name in sums_of if name not in FOLLOWING}
    model.following = {name: np.array([float(rows[word][name]) if word in rows else 0.0 for word in model.often.tolist()]) for name in FOLLOWING}
    for k in range(2, order + 1):
        t |= discounts(f"gram{k}", *[t[f"gram{k}_n{j}"] for j in range(1, 5)])
    t |= discounts("histories", t["h1"], t["h2"], t["h3"], t["h4"])
    t["histories_left"] = sum(t[f"histories_d{k}"] * m for k, m in ((1, t["h1"]), (2, t["h2"]), (3, t["h"] - t["h1"] - t["h2"])))
    return model


#: What is known of a text where it is read; the sums of its n-grams' log probabilities come from the ranges.
TEXTS = {"version": "i8", "n_tokens": "i8", "n_known": "i8", "base_score": "f8"}


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``lm``: the texts' tokens, known tokens and log10 probabilities.

    Results are joined to the rows by a 64-bit hash of the text.
    """
    t = model.totals
    columns = [*[f"w{k}" for k in range(model.order)], "text"]
    sent_as = pa.schema([("part", pa.int32()), ("block", pa.int64()), *[(name, pa.binary()) for name in [*columns, *TEXTS]]])
    back_as = pa.schema([("block", pa.int64()), *[(name, pa.binary()) for name in ["text", "sum", *TEXTS]]])
    as_ddl = lambda schema: ", ".join(f"{x.name} {({pa.int32(): 'int', pa.int64(): 'long'}).get(x.type, 'binary')}" for x in schema)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b, data, offsets in blocks(batch.column(1), SENT):
                hashes, bounds = tokens(data, offsets)
                words, n = model.numbered(hashes)
                base = np.log10((n + 1) / (t["tokens"] + t["words"] + 1))
                known = [batch.column(0).slice(a, b - a).to_numpy(), np.diff(bounds), sums(n > 0, bounds), sums(base, bounds)]
                own = {name: squeezed(x, kind) for (name, kind), x in zip(TEXTS.items(), known)}
                rows = [{"part": -1 - block % 1_000_003, "block": block} | own]
                text = np.repeat(np.arange(b - a), np.diff(bounds))
                rows += [{"part": part, "block": block} | cells for part, cells in model.dealt(grams_at(words, bounds, model.order), text=text)]
                yield pa.RecordBatch.from_pylist(rows, sent_as)
                block += 1
                release_memory()

    def answer(table: pa.Table) -> pa.Table:
        release_memory()
        part = table["part"][0].as_py()
        if part < 0:
            return pa.Table.from_pylist(table.select(["block", *TEXTS]).to_pylist(), back_as)
        last = np.unique(np.concatenate([np.unique(expanded(cell)) for cell in table[columns[-2]].to_pylist()]))
        own, out = model.part(part, last), []
        held, size = [], 0
        for row in range(len(table)):
            held.append([expanded(table[name][row].as_py()) for name in columns])
            size += len(held[-1][0])
            if size < SCORED and row + 1 < len(table):
                continue
            log = np.rint(np.log10(own.score([np.concatenate(x) for x in list(zip(*held))[:-1]])) * UNIT)
            ends = np.cumsum([0, *[len(x[0]) for x in held]])
            for k, x in enumerate(held):
                total = np.bincount(x[-1], log[ends[k] : ends[k + 1]])
                texts = np.flatnonzero(total)
                out.append({"block": table["block"][row + 1 - len(held) + k].as_py(), "text": squeezed(texts), "sum": squeezed(total[texts], "i8")})
            held, size = [], 0
        return pa.Table.from_pylist(out, back_as)

    def total(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        (own,) = [row for row in rows if row["version"] is not None]
        found = {name: expanded(own[name], kind) for name, kind in TEXTS.items()}
        score = np.zeros(len(found["version"]), np.int64)
        for row in rows:
            if row["text"] is not None:
                score[expanded(row["text"])] += expanded(row["sum"], "i8")
        return pa.table(found | {"score": score / UNIT})

    version = F.xxhash64(F.coalesce(text_col, F.lit("")))
    sent = docs.select(version.alias("version"), text_col).mapInArrow(send, as_ddl(sent_as))
    sums_back = sent.groupBy("part").applyInArrow(answer, as_ddl(back_as))
    found = sums_back.groupBy("block").applyInArrow(total, "version long, n_tokens long, n_known long, base_score double, score double")
    found = stored(found.dropDuplicates(["version"]), "language_model_scores")
    lm = found.select(F.col("version").alias("__version"), F.struct("n_tokens", "n_known", "base_score", "score").alias("lm"))
    return docs.withColumn("__text", version).join(broadcast_if_small(lm), F.col("__text") == F.col("__version"), "left").select(*docs.columns, "lm")


def held_out(doc_id: Column) -> Column:
    """Every seventh document by the CRC-32 of its id is not learned from; one without an id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of every document under a model of the documents not held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", held_out(F.col("doc_id")))
    model = train(docs.where("not held_out"))
    train_tokens = F.lit(int(model.totals["tokens"])).cast("long").alias("train_tokens")
    return score(docs, model).select("doc_id", "held_out", "lm.n_tokens", "lm.n_known", train_tokens, "lm.base_score", "lm.score")
