"""Boolean search over the corpus, using the syntax of the screeners' saved searches.

An expression combines operands with ``AND``, ``OR`` and ``NOT``, which have equal precedence and are left-associative.
An operand is a word, a double-quoted phrase, a parenthesised expression, or a range of publication years::

    ("equilibrium constant" OR keq) AND "2007"[Date - Publication] : "3000"[Date - Publication] NOT binding
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, explode, isnotnull, lit, when

from proofsheet.functions.predicates import all_of, any_of
from proofsheet.functions.text import padded_words

# Years not covered by the printed series. The search service treats 3000 as "no upper bound".
REVIEW_YEARS = (2007, 3000)

_OPERATORS = ("AND", "OR", "NOT")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_YEAR_RANGE_PATTERN = re.compile(
    r'"([0-9]{4})"\[Date - Publication\] : "([0-9]{4})"\[Date - Publication\]'
)
_TOKEN_PATTERN = re.compile(
    rf'{_YEAR_RANGE_PATTERN.pattern}|"[^"]*"|{_WORD_PATTERN.pattern}|[^ \t\r\n]'
)


@dataclass(frozen=True)
class Search:
    """A named search. A malformed ``expression`` raises a ``ValueError`` describing the syntax error."""

    name: str
    expression: str

    def __post_init__(self) -> None:
        _to_postfix(self.expression)

    def condition(self, text: Column) -> Column:
        """Build the match predicate, which is never null. ``text`` must be normalised with ``padded_words``."""
        # Each entry pairs a combiner with a flat list of conditions, so long operator chains do not nest.
        stack = []
        for token in _to_postfix(self.expression):
            if token in _OPERATORS:
                (combine_right, right), (combine_left, left) = stack.pop(), stack.pop()
                combine = any_of if token == "OR" else all_of
                operands = left if combine_left is combine else [combine_left(left)]
                operands.append(
                    ~combine_right(right) if token == "NOT" else combine_right(right)
                )
                stack.append((combine, operands))
            elif year_match := _YEAR_RANGE_PATTERN.fullmatch(token):
                stack.append(
                    (
                        all_of,
                        [published_within((int(year_match[1]), int(year_match[2])))],
                    )
                )
            else:
                stack.append((all_of, [text.contains(padded_words(lit(token)))]))
        combine, conditions = stack.pop()
        return combine(conditions)


def _to_postfix(expression: str) -> list[str]:
    """Parse an infix expression into tokens in postfix order."""
    output = []
    operator_stack = []
    expects_operand = True
    for match in _TOKEN_PATTERN.finditer(expression):
        token = match[0]
        if token == "(" if expects_operand else token in _OPERATORS:
            operator_stack.append(token)
            expects_operand = True
            continue
        if expects_operand and token not in _OPERATORS and _WORD_PATTERN.search(token):
            output.append(token)
        elif not expects_operand and token == ")" and operator_stack:
            operator_stack.pop()
        else:
            raise ValueError(f"unexpected {token!r} at character {match.start() + 1}")
        expects_operand = False
        if operator_stack and operator_stack[-1] != "(":
            output.append(operator_stack.pop())
    if expects_operand or operator_stack:
        raise ValueError("the expression is incomplete")
    return output


_IN_REVIEW_YEARS = '"{}"[Date - Publication] : "{}"[Date - Publication]'.format(
    *REVIEW_YEARS
)

# The review's three recurring searches.
REVIEW_SEARCHES = (
    Search(
        "equilibrium_constant",
        f'"equilibrium constant" AND enzyme AND {_IN_REVIEW_YEARS}',
    ),
    Search("energy_of_reaction", '"energy of reaction" AND (enzyme OR enzymatic)'),
    Search("keq", f"keq AND (enzyme OR enzymatic) AND {_IN_REVIEW_YEARS}"),
)


def published_within(years: tuple[int, int]) -> Column:
    """Check whether the publication year is non-null and within the inclusive range."""
    return isnotnull("publication_year") & col("publication_year").between(*years)


def search_corpus(
    articles: DataFrame, searches: Sequence[Search] = REVIEW_SEARCHES
) -> DataFrame:
    """Return one row per ``search_name`` and matching article, evaluating all searches in a single pass.

    A phrase must occur entirely within the title or the abstract. Both are padded before concatenation, so the double
    space between them prevents matches across the boundary.
    """
    texts = articles.withColumn(
        "_text", concat(padded_words(col("title")), padded_words(col("abstract")))
    )
    search_names = array(
        *(when(search.condition(col("_text")), search.name) for search in searches)
    )
    exploded = texts.select(
        explode(search_names.cast("array<string>")).alias("search_name"),
        *articles.columns,
    )
    return exploded.filter(isnotnull("search_name"))
