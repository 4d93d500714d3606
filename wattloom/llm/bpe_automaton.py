"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024).
It starts with one state that has a self-loop for every base symbol. Each merge ``u v -> w`` then adds a gadget:
every state with a ``u`` transition gains a ``w`` transition, and all ``u`` transitions are redirected to a copy
of their old target state without the ``v`` transition.

All transitions on a token share one target state. Each token is assigned a column range in the transition table,
and every token merged from it as the left operand gets a subrange, thereby inheriting its transitions. A state's
row is then stored as the sorted bounds of the column ranges that have no transition.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate

Merge = tuple[int, int, int]
_NO_TOKEN = -1


def _remove_transitions(row: array, start: int, end: int) -> array:
    """Return a copy of a state's row without the transitions in columns ``[start, end)``."""
    lo = bisect_left(row, start)
    hi = bisect_right(row, end)
    bounds = [bound for bound, index in ((start, lo), (end, hi)) if index % 2 == 0]
    return row[:lo] + array(row.typecode, bounds) + row[hi:]


class TokenAutomaton:
    """Tokenization DFA built from each symbol's base token and the ``(left, right, merged)`` merges in rank order."""

    def __init__(self, base_tokens: Sequence[int], merges: Sequence[Merge]) -> None:
        self._symbols = len(base_tokens)
        self._compile_matcher(self._apply_gadgets(base_tokens, merges))

    def _apply_gadgets(
        self, base_tokens: Sequence[int], merges: Sequence[Merge]
    ) -> dict[int, tuple[int, ...]]:
        """Build the transition table and return the symbol sequence of every token that has transitions."""
        vocab_size = 1 + max([*base_tokens, *(merged for _, _, merged in merges)])
        widths = [1] * vocab_size
        for left, _, merged in reversed(merges):
            widths[left] += widths[merged]
        columns = dict(
            zip(
                base_tokens,
                accumulate((widths[token] for token in base_tokens), initial=0),
            )
        )
        targets = [array("H" if vocab_size < 2**16 else "I")] * vocab_size
        token_symbols = {token: (symbol,) for symbol, token in enumerate(base_tokens)}

        for left, right, merged in merges:
            if left not in columns or right not in columns or merged in columns:
                raise ValueError(
                    "each merge must make a new token out of tokens that earlier merges made"
                )
            # A merge whose tokens can never be adjacent needs no gadget.
            if (
                left in token_symbols
                and right in token_symbols
                and bisect_right(targets[left], columns[right]) % 2 == 0
            ):
                token_symbols[merged] = token_symbols[left] + token_symbols[right]
                targets[merged] = targets[right]
                targets[left] = _remove_transitions(
                    targets[left], columns[right], columns[right] + widths[right]
                )
            widths[left] -= widths[merged]
            columns[merged] = columns[left] + widths[left]

        # The start state has every transition. It is stored last so that _NO_TOKEN (-1) indexes it.
        self._target = [*targets, array("H")]
        self._column = array(
            "i", (columns.get(token, 0) for token in range(vocab_size))
        )
        self._length = array(
            "i", (len(token_symbols.get(token, ())) for token in range(vocab_size))
        )
        return token_symbols

    def _compile_matcher(self, token_symbols: Mapping[int, tuple[int, ...]]) -> None:
        """Build the Aho-Corasick tables used to find the tokens ending at each input position."""
        goto: dict[int, int] = {}
        longest_match, edges = array("i", [_NO_TOKEN]), []
        for token, symbols in token_symbols.items():
            node = 0
            for depth, symbol in enumerate(symbols):
                key = node * self._symbols + symbol
                if key not in goto:
                    goto[key] = len(longest_match)
                    longest_match.append(_NO_TOKEN)
                    edges.append((depth, key))
                node = goto[key]
            longest_match[node] = token

        failure_links = array("i", [0]) * len(longest_match)
        next_match = array("i", [_NO_TOKEN]) * len(self._length)
        for depth, key in sorted(edges):
            node, (suffix, symbol) = goto[key], divmod(key, self._symbols)
            while depth and not failure_links[node]:
                suffix = failure_links[suffix]
                failure_links[node] = goto.get(suffix * self._symbols + symbol, 0)
            if longest_match[node] == _NO_TOKEN:
                longest_match[node] = longest_match[failure_links[node]]
            else:
                next_match[longest_match[node]] = longest_match[failure_links[node]]
        self._step, self._fallback, self._longest, self._shorter = (
            goto,
            failure_links,
            longest_match,
            next_match,
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Check whether the tokens are the canonical BPE encoding of the word they form."""
        return all(
            self._length[token]
            and bisect_right(self._target[previous], self._column[token]) % 2 == 0
            for previous, token in zip([_NO_TOKEN, *tokens], tokens)
        )

    def encode(self, symbols: Sequence[int]) -> list[int]:
        """Return the unique accepted token sequence for a word, in time linear in its length.

        Of the tokens ending at each position, exactly one has a transition from the state at its start position.
        """
        goto = self._step
        failure_links = self._fallback
        longest_match = self._longest
        next_match = self._shorter
        targets = self._target
        columns = self._column
        lengths = self._length
        stride = self._symbols
        node, last_tokens = 0, [_NO_TOKEN]
        for symbol in symbols:
            while not (next_node := goto.get(node * stride + symbol)):
                node = failure_links[node]
            node = next_node
            token = longest_match[node]
            while (
                bisect_right(targets[last_tokens[-lengths[token]]], columns[token]) & 1
            ):
                token = next_match[token]
            last_tokens.append(token)

        tokens, end = [], len(symbols)
        while end:
            tokens.append(last_tokens[end])
            end -= lengths[last_tokens[end]]
        return tokens[::-1]
