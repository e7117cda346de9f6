"""K-way merge of sorted string runs that avoids recomparing known common prefixes.

Implements the LCP-aware tournament tree of Bingmann, Eberle and Sanders (Algorithmica, 2017). Each candidate
tracks the length of its longest common prefix (LCP) with the string it last lost to. Of two candidates, the one
with the longer LCP sorts first. Bytes are compared only when the LCPs are equal, starting at that offset.
"""

from collections.abc import Iterator, Sequence

Entry = tuple[int, bytes, int]
"""A tuple of (LCP length with the previous string, string, tag)."""

_EXHAUSTED: Entry = (-1, b"", -1)


def merge_runs(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge sorted runs of equal-length strings. The first entry of each run, and of the output, has an LCP of 0."""
    num_runs = len(runs)
    if not num_runs:
        return
    heads = [next(run, _EXHAUSTED) for run in runs]
    lcps, strings, tags = (list(column) for column in zip(*heads, strict=True))

    # Run `r` is leaf `num_runs + r`. Each node stores the loser of its comparison. While the tree is being built,
    # an empty node stores the first run that reaches it.
    losers: list[int | None] = [None] * num_runs
    pending_runs = list(range(num_runs))
    winner = pending_runs.pop()
    while True:
        node = (num_runs + winner) >> 1
        winner_lcp = lcps[winner]
        while node:
            opponent = losers[node]
            if opponent is None:
                losers[node] = winner
                break
            if lcps[opponent] > winner_lcp:
                losers[node], winner, winner_lcp = winner, opponent, lcps[opponent]
            elif lcps[opponent] == winner_lcp >= 0:
                winner_suffix = int.from_bytes(strings[winner][winner_lcp:])
                opponent_suffix = int.from_bytes(strings[opponent][winner_lcp:])
                if opponent_suffix < winner_suffix:
                    losers[node], winner = winner, opponent
                lcps[losers[node]] = (
                    len(strings[winner])
                    - ((winner_suffix ^ opponent_suffix).bit_length() + 7) // 8
                )
            node >>= 1
        if node:
            winner = pending_runs.pop()
        elif winner_lcp < 0:
            return
        else:
            yield winner_lcp, strings[winner], tags[winner]
            lcps[winner], strings[winner], tags[winner] = next(runs[winner], _EXHAUSTED)
