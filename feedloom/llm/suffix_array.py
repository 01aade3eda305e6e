"""Suffix arrays by induced sorting, and the common prefixes of neighbouring suffixes, in numpy."""

import numpy as np

from feedloom.llm.texts import BASE, mixed, powers


def prefix_hashes(text: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any piece of ``text``; see ``piece_hashes``."""
    value = mixed(text.astype(np.uint64) + np.uint64(1))
    out = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(value * powers(len(text)), out=out[1:])
    return out


def inverse_powers(n: int) -> np.ndarray:
    out = np.full(n, np.uint64(pow(int(BASE), -1, 1 << 64)))
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def piece_hashes(sums: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the pieces ``[start, end)``; equal pieces have equal hashes wherever they stand."""
    return (sums[end] - sums[start]) * inverse[start]


def ranked(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Rank of each entry when ``order`` sorts ``values``; equal values share a rank."""
    out = np.empty(len(values), np.int64)
    out[order] = np.cumsum(np.concatenate([[0], values[order][1:] != values[order][:-1]]))
    return out


def by_doubling(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a short string of names."""
    rank, step = names.astype(np.int64), 1
    while True:
        after = np.concatenate([rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64)])
        pair = rank * (len(rank) + 2) + after
        order = np.argsort(pair, kind="stable")
        rank, step = ranked(pair, order), 2 * step
        if not len(rank) or rank.max() == len(rank) - 1 or step >= len(rank):
            return order


def deal(queues: list, positions: np.ndarray, letters: np.ndarray) -> None:
    """Append positions to the queues of their letters, in order."""
    order = np.argsort(letters, kind="stable")
    found, starts = np.unique(letters[order], return_index=True)
    for letter, part in zip(found, np.split(positions[order], starts[1:])):
        queues[letter].append(part)


def induced(text: np.ndarray, small: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Sort all suffixes from the order of the leftmost small ones (``seeds``).

    One pass from the smallest letter up places the larger suffixes, one from the largest
    letter down the smaller ones; a letter's suffixes are handled together.
    """
    count = 256
    given: list[list] = [[] for _ in range(count)]
    deal(given, seeds, text[seeds])
    larger: list[list] = [[] for _ in range(count)]
    for letter in range(count):
        done = 0
        while done < len(larger[letter]):
            waiting = larger[letter][done:]
            done = len(larger[letter])
            spread(larger, np.concatenate(waiting), text, ~small)
        if given[letter]:
            spread(larger, np.concatenate(given[letter]), text, ~small)
    smaller: list[list] = [[] for _ in range(count)]
    for letter in range(count - 1, -1, -1):
        done = 0
        while done < len(smaller[letter]):
            waiting = smaller[letter][done:]
            done = len(smaller[letter])
            spread(smaller, np.concatenate(waiting), text, small)
        if larger[letter]:
            spread(smaller, np.concatenate(larger[letter])[::-1], text, small)
    none = np.empty(0, np.int64)
    last = np.array([len(text) - 1])  # nothing follows it that could place it
    return np.concatenate([last] + [np.concatenate([none, *larger[c], np.concatenate([none, *smaller[c]])[::-1]]) for c in range(count)])


def spread(queues: list, positions: np.ndarray, text: np.ndarray, kind: np.ndarray) -> None:
    """Queue the suffixes that begin one letter before ``positions`` and are of the given kind."""
    before = positions[positions > 0] - 1
    before = before[kind[before]]
    if len(before):
        deal(queues, before, text[before])


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (bytes, the last one a unique 0), in order."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # a suffix is small if it is less than the one after it; equal letters take the kind of the next
    differs = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    nearest = differs[np.searchsorted(differs, np.arange(n))]
    small = np.append(text, 0)[nearest] < np.append(text, 0)[nearest + 1]
    small[-1] = True
    leftmost = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    order = induced(text, small, leftmost)
    marked = np.zeros(n, bool)
    marked[leftmost] = True
    first = order[marked[order]]  # sorted by the pieces between leftmost small positions
    ends = np.append(leftmost[1:] + 1, n)
    piece = piece_hashes(prefix_hashes(text), inverse_powers(n), leftmost, np.minimum(ends, n))
    index = np.empty(n, np.int64)
    index[leftmost] = np.arange(len(leftmost))
    names = ranked(piece, index[first])
    return induced(text, small, leftmost[by_doubling(names)])


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each position its suffix's common prefix with the one before it in ``order``, up to ``most``."""
    sums, inverse = prefix_hashes(text), inverse_powers(len(text) + 1)
    before = np.full(len(text), len(text))
    before[order[1:]] = order[:-1]
    here, length = np.arange(len(text)), np.zeros(len(text), np.int64)
    step = 1 << (most.bit_length() - 1)
    while step:
        longer = length + step
        fits = np.flatnonzero((longer <= most) & (here + longer <= len(text)) & (before + longer <= len(text)))
        same = piece_hashes(sums, inverse, here[fits], here[fits] + longer[fits]) == piece_hashes(sums, inverse, before[fits], before[fits] + longer[fits])
        length[fits[same]] = longer[fits[same]]
        step //= 2
    return length
