"""Exact whole-line matching for items that are too short to be meaningful as substring matches."""

import numpy as np

from wickline.llm.decontamination.qgrams import Match
from wickline.llm.support.arrays import lengths_to_offsets
from wickline.llm.support.text import (
    LINE_FEED,
    to_code_points,
    normalise,
    from_code_points,
    find_true_runs,
)


class LineIndex:
    """Index of normalised items that must match a whole line, several consecutive lines, or an entire text."""

    def __init__(self, items: list[str]):
        self._numbers = {item: idx for idx, item in enumerate(items)}
        self._longest = max(map(len, items))

    def search(self, texts: list[str]) -> list[Match]:
        """Return the first occurrence of each matching item in each text."""
        raw_codes = to_code_points("".join(f"{text}\n" for text in texts))
        codes, source_offsets = normalise(
            raw_codes, np.flatnonzero(raw_codes == LINE_FEED)
        )
        normalised_text, (starts, ends) = from_code_points(codes), find_true_runs(
            codes != LINE_FEED
        )
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text_indices = (
            np.searchsorted(text_starts, source_offsets[starts], "right") - 1
        ).tolist()
        matches: dict[tuple[int, int], Match] = {}
        for first in np.flatnonzero(ends - starts <= self._longest):
            text_idx, candidate = text_indices[first], ""
            for last in range(first, len(starts)):
                candidate = (
                    f"{candidate} {normalised_text[starts[last] : ends[last]]}".lstrip()
                )
                if text_indices[last] != text_idx or len(candidate) > self._longest:
                    break
                if (item_idx := self._numbers.get(candidate)) is not None:
                    span = (
                        source_offsets[[starts[first], ends[last] - 1]]
                        + (0, 1)
                        - text_starts[text_idx]
                    )
                    matches.setdefault(
                        (text_idx, item_idx),
                        Match(text_idx, item_idx, *span.tolist(), 0),
                    )
        return list(matches.values())
