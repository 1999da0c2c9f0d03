"""A generalised suffix automaton (Blumer et al., 1987) over the token sequences of benchmark items.

It accepts every contiguous token sequence that occurs in any item. While scanning a text, it tracks the longest
match ending at each token in amortised constant time, regardless of the number of items. The built automaton is
stored in flat arrays, so it is cheap to broadcast and fast to deserialise.
"""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain

_NONE = -1


class SuffixAutomaton:
    """Finds windows in a token stream. A window is any ``window_lengths[i]`` consecutive tokens of item ``i``."""

    def __init__(self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]):
        self._link = array("i", [_NONE])
        self._length = array("i", [0])
        transitions: list[dict[int, int]] = [{}]
        for item in items:
            state = 0
            for token in item:
                state = self._extend(transitions, state, token)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._move_token = array("i", chain.from_iterable(map(sorted, transitions)))
        self._move_target = array(
            "i",
            (targets[token] for targets in transitions for token in sorted(targets)),
        )
        self._mark_windows(items, window_lengths)

    def longest_matches(
        self, tokens: Iterable[int], max_length: int | None = None
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token."""
        link = self._link
        length = self._length
        offsets = self._first_move
        transition_tokens = self._move_token
        state = match_length = 0
        for token in tokens:
            while True:
                end = offsets[state + 1]
                transition = bisect_left(transition_tokens, token, offsets[state], end)
                if transition < end and transition_tokens[transition] == token:
                    state = self._move_target[transition]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            if max_length and match_length > max_length:
                match_length = max_length
                if length[link[state]] == max_length:
                    state = link[state]
            yield state, match_length

    def occurrences(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each window occurrence's start, end, window id and the length of the longest match ending there."""
        for end, (state, match_length) in enumerate(self.longest_matches(tokens), 1):
            window_id = self._longest_window[state]
            while window_id != _NONE:
                if self._window_length[window_id] <= match_length:
                    yield end - self._window_length[
                        window_id
                    ], end, window_id, match_length
                window_id = self._shorter_window[window_id]

    def items_with(self, window_id: int) -> Sequence[int]:
        """Return the indices of the items that contain the given window."""
        return self._window_items[
            self._first_item[window_id] : self._first_item[window_id + 1]
        ]

    def _extend(self, transitions: list[dict[int, int]], last: int, token: int) -> int:
        """Get or create the state whose longest string is that of ``last`` followed by ``token``."""
        if token in transitions[last]:
            return self._exact_successor(transitions, last, token)
        new_state = self._add_state(transitions, {}, self._length[last] + 1, 0)
        while last != _NONE and token not in transitions[last]:
            transitions[last][token] = new_state
            last = self._link[last]
        if last != _NONE:
            self._link[new_state] = self._exact_successor(transitions, last, token)
        return new_state

    def _exact_successor(
        self, transitions: list[dict[int, int]], state: int, token: int
    ) -> int:
        """Follow a transition, first cloning the target state if it also represents longer strings."""
        target = transitions[state][token]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(
            transitions, dict(transitions[target]), length, self._link[target]
        )
        self._link[target] = clone
        while state != _NONE and transitions[state].get(token) == target:
            transitions[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self,
        transitions: list[dict[int, int]],
        outgoing: dict[int, int],
        length: int,
        link: int,
    ) -> int:
        transitions.append(outgoing)
        self._length.append(length)
        self._link.append(link)
        return len(transitions) - 1

    def _mark_windows(
        self, items: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ) -> None:
        """Assign ids to the distinct windows, and link each state to the windows that are suffixes of its strings."""
        entries = {
            (state, length, item_index)
            for item_index, (item, length) in enumerate(
                zip(items, window_lengths, strict=True)
            )
            for state, match_length in self.longest_matches(item, length)
            if match_length == length
        }
        entries = sorted(
            entries, key=lambda entry: (self._length[entry[0]], *entry), reverse=True
        )
        self._longest_window = array("i", [_NONE]) * len(self._link)
        self._window_length, self._shorter_window = array("i"), array("i")
        self._first_item, self._window_items = array("i"), array("i")
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            window_id = self._longest_window[self._link[state]]
            while entries and entries[-1][0] == state:
                _, length, item_index = entries.pop()
                if window_id == _NONE or self._window_length[window_id] != length:
                    self._shorter_window.append(window_id)
                    self._window_length.append(length)
                    self._first_item.append(len(self._window_items))
                    window_id = len(self._window_length) - 1
                self._window_items.append(item_index)
            self._longest_window[state] = window_id
        self._first_item.append(len(self._window_items))
