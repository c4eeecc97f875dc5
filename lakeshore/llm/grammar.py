"""Re-Pair: compression of an id sequence by a grammar of frequent pairs.

Pairs of neighbouring symbols that occur often are replaced by new symbols, again
and again, until no pair is frequent any more; a rule keeps the two symbols that it stands
for.  Each round replaces all frequent pairs at once, so a sequence is read a few times only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BUCKET_BITS = 18
#: Odd multipliers for the rounds in turn, so that pairs that share a bucket once hardly do so again.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@dataclass
class Grammar:
    """Symbols under ``len(alphabet)`` stand for the ids there; the following ones for two symbols each, as the rules say."""

    symbols: np.ndarray
    alphabet: np.ndarray
    rules: np.ndarray

    @property
    def first(self) -> int:
        """The first rule's symbol."""
        return len(self.alphabet)


def compress(ids: np.ndarray, keep: int, least: int = 8) -> Grammar:
    """Replace pairs until none is found that occurs ``least`` times.

    The id ``keep`` is never part of a pair, so it stays a symbol of its own.  Pairs are
    counted by hash, one pair for each bucket; the others wait for the next round, which
    deals the pairs anew.
    """
    used = np.zeros(int(ids.max(initial=keep)) + 1, dtype=bool)
    used[ids] = True
    alphabet = np.flatnonzero(used)
    symbols = (np.cumsum(used, dtype=np.uint32) - np.uint32(1))[ids]
    apart = np.uint64(np.searchsorted(alphabet, keep) if used[keep] else len(ids) + len(alphabet))
    top, rules = len(alphabet), [np.zeros((0, 2), dtype=np.uint32)]
    turn = idle = 0
    while idle < 2 and len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        bucket = ((pairs * FACTORS[turn % len(FACTORS)]) >> np.uint64(64 - BUCKET_BITS)).view(np.int64)
        owner = np.zeros(1 << BUCKET_BITS, dtype=np.uint64)
        owner[bucket] = pairs
        at = np.flatnonzero(owner[bucket] == pairs)
        bucket = bucket[at]
        often = np.flatnonzero(np.bincount(bucket, minlength=1 << BUCKET_BITS) >= least)
        left, right = owner[often] >> np.uint64(32), owner[often] & np.uint64(0xFFFFFFFF)
        free = (left != apart) & (right != apart)
        often, left, right = often[free], left[free], right[free]
        turn, idle = turn + 1, 0 if len(often) else idle + 1
        rule_of = np.zeros(1 << BUCKET_BITS, dtype=np.uint32)
        rule_of[often] = top + np.arange(len(often))
        rule = rule_of[bucket]
        found = np.flatnonzero(rule)
        at, rule = at[found], rule[found]
        # Of pairs that share a symbol, every other one is replaced, from the left.
        nth = np.arange(len(at))
        opens = np.diff(at, prepend=-2) != 1
        first = (nth - np.maximum.accumulate(np.where(opens, nth, 0))) % 2 == 0
        symbols[at[first]] = rule[first]
        symbols = np.delete(symbols, at[first] + 1)
        rules.append(np.stack([left, right], axis=1).astype(np.uint32))
        top += len(often)
    return Grammar(symbols, alphabet.astype(np.uint32), np.concatenate(rules))


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = [1] * first
    for left, right in rules.tolist():
        lengths.append(lengths[left] + lengths[right])
    return np.array(lengths[first:], dtype=np.int64)


def expand(symbols: np.ndarray, alphabet: np.ndarray, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that a sequence of symbols stands for; ``lengths`` has those of the rules."""
    first, sizes = len(alphabet), np.concatenate([np.ones(len(alphabet), dtype=np.int64), lengths])
    symbols = symbols.astype(np.int64)
    ends = np.cumsum(sizes[symbols])
    ids, place = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint32), ends - sizes[symbols]
    while len(symbols):
        ready = symbols < first
        ids[place[ready]] = alphabet[symbols[ready]]
        pairs, start = rules[symbols[~ready] - first].astype(np.int64), place[~ready]
        symbols, place = pairs.ravel(), np.stack([start, start + sizes[pairs[:, 0]]], axis=1).ravel()
    return ids
