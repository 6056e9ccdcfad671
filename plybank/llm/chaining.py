"""Chain matching text segments across word insertions and deletions."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby


def find_longest_chains(
    alignments: Iterable[dict], max_drift: int
) -> Iterator[list[dict]]:
    """Yield the tokens of the longest chain ending in each contiguous segment of the alignments.

    An alignment has `tokens`, sorted by position (`place`) in the original, and a `shift` giving
    their offset in the copy. A chain moves forward in both texts and never reuses a token from
    either. The shifts of consecutive segments differ by at most `max_drift`. Chains with a constant
    shift are omitted because a single alignment already covers them.
    """
    chains_by_shift = defaultdict(list)
    for shift, segment in sorted(
        _pieces(alignments), key=lambda entry: entry[1][-1]["place"]
    ):
        longest, has_drift = segment, False
        for prev_shift in range(shift - max_drift, shift + max_drift + 1):
            for prev_chain, prev_has_drift in chains_by_shift.get(prev_shift, ()):
                min_position = prev_chain[-1]["place"] + 1 + max(prev_shift - shift, 0)
                suffix = segment[max(min_position - segment[0]["place"], 0) :]
                if suffix and len(prev_chain) + len(suffix) > len(longest):
                    longest = prev_chain + suffix
                    has_drift = prev_has_drift or prev_shift != shift
        chains_by_shift[shift].append((longest, has_drift))
        if has_drift:
            yield longest


def _pieces(alignments: Iterable[dict]) -> Iterator[tuple[int, list[dict]]]:
    for alignment in alignments:
        indexed_tokens = enumerate(alignment["tokens"])
        for _, run in groupby(
            indexed_tokens, lambda entry: entry[1]["place"] - entry[0]
        ):
            yield alignment["shift"], [token for _, token in run]
