"""Byte-pair encoding of every prefix of a word by dynamic programming.

The encoding of a prefix is the encoding of a shorter prefix plus one token.
The right last token is the one that, next to the token before it, survives
the merges: no merge across their border may come before the merges inside
them.  So each prefix needs only its last token and its token count, and all
words that share a prefix share these states.
"""

from collections.abc import Callable

NEVER = float("inf")


class PrefixEncoder:
    """States of all prefixes of words, for one vocabulary and its merge order.

    ``rank(left, right)`` is the order of a merge, or None when there is none;
    lower ranks merge first, and equal ranks from left to right.  ``known``
    holds every token.  Tokens and words are strings or tuples of symbols that
    can be sliced and joined.
    """

    def __init__(self, known, rank: Callable[[str, str], float | None], symbols: Callable[[str], list[str]] = list):
        self.rank = rank
        self.known = known
        self.symbols = symbols
        self.longest = max(map(len, known), default=1)
        self._edges: dict[str, tuple | None] = {}

    def merge(self, parts: list[str], made: dict | None = None) -> list[str]:
        """Plain encoding by repeated merges; ``made`` collects who merged into what."""
        parts = list(parts)
        while len(parts) > 1:
            best, at = NEVER, -1
            for i in range(len(parts) - 1):
                rank = self.rank(parts[i], parts[i + 1])
                if rank is not None and rank < best:
                    best, at = rank, i
            if at < 0:
                break
            left, right = parts[at], parts[at + 1]
            parts[at : at + 2] = [left + right]
            if made is not None:
                made[left + right] = (left, right, best)
        return parts

    def edges(self, token: str) -> tuple | None:
        """What stands at the token's left and right border while it is merged, and until which rank.

        None for a token that its own text doesn't encode to.
        """
        if token in self._edges:
            return self._edges[token]
        made: dict[str, tuple[str, str, float]] = {}
        found = None
        if self.merge(self.symbols(token), made) == [token]:
            sides = []
            for side in (0, 1):
                part, until, spine = token, NEVER, []
                while True:
                    spine.append((part, until))
                    if part not in made:
                        break
                    until, part = made[part][2], made[part][side]
                sides.append(spine[::-1])
            found = (sides[0], sides[1])
        self._edges[token] = found
        return found

    def side_by_side(self, left: str, right: str) -> bool:
        """Whether merging the joined text of two tokens gives back these two."""
        a, b = self.edges(left), self.edges(right)
        if a is None or b is None:
            return False
        a, b, i, j, rank = a[1], b[0], 0, 0, self.rank
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            crossing = rank(x, y)
            if crossing is not None and crossing < x_until and crossing <= y_until:
                return False
            if x_until <= y_until:
                if x_until == NEVER:
                    return True
                i += 1
            else:
                j += 1

    def last_token(self, word: str, end: int, states: list, final: str | None = None) -> tuple[int, str]:
        """Token count and last token of ``word[:end]``, given the states of all shorter prefixes.

        ``final`` replaces the last symbol, for vocabularies that mark word ends.
        """
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] if final is None else word[start : end - 1] + final
            if token not in self.known:
                continue
            count, before = states[start]
            if before is None:
                if start == 0 and self.edges(token) is not None:
                    return 1, token
            elif self.side_by_side(before, token):
                return count + 1, token
        return states[end - 1][0] + 1, word[end - 1 : end] if final is None else final

    def extend(self, word: str, states: list) -> None:
        """Add the states of all prefixes of ``word`` that ``states`` lacks."""
        if not states:
            states.append((0, None))
        for end in range(len(states), len(word) + 1):
            states.append(self.last_token(word, end, states))


def tokens_of(word: str, states: list) -> list[str]:
    """The encoding of a word, read backwards from its prefix states."""
    found, end = [], len(word)
    while end:
        token = states[end][1]
        found.append(token)
        end -= len(token)
    return found[::-1]
