"""Multi-pattern substring matching without a cross join of texts and terms."""

from collections.abc import Sequence
from operator import itemgetter

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citydesk.functions.documents import map_documents
from citydesk.functions.text import character_ngrams
from citydesk.operators.joins import lookup_join
from citydesk.operators.sizing import collect_inline_values


class TermFinder:
    """An Aho-Corasick automaton that matches a set of distinct terms in one pass over a text."""

    def __init__(self, terms: Sequence[str]):
        self._in_every_text = [terms.index("")] if "" in terms else []
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, term in enumerate(terms):
            self._automaton.add_word(term, index)
        self._automaton.make_automaton()

    def find(self, text: str) -> list[int]:
        """Return the sorted indices of the terms that occur in ``text``."""
        matches = self._automaton.iter(text) if len(self._automaton) else ()
        return sorted({*self._in_every_text, *map(itemgetter(1), matches)})


def join_contained_terms(df: DataFrame, text_col: str, terms: DataFrame) -> DataFrame:
    """Join each row to every term that is a literal substring of ``text_col``, once per term.

    ``terms`` has one column of distinct, non-null strings, which is added to the result. A small
    term list is matched map-side. For a large one, each text is exploded into character n-grams of
    the terms' lengths, which are equi-joined to the terms.
    """
    (term_col,) = terms.columns
    df = df.filter(F.col(text_col).isNotNull())
    inline_terms = collect_inline_values(terms)
    if inline_terms is not None:
        finder = TermFinder(inline_terms)

        def find_terms(text: str) -> list[str]:
            return [inline_terms[index] for index in finder.find(text)]

        matched_terms = map_documents(F.col(text_col), find_terms, "array<string>")
        return df.withColumn(term_col, F.explode(matched_terms))
    lengths = [row[0] for row in terms.select(F.length(term_col)).distinct().collect()]
    ngrams = F.concat(
        *[character_ngrams(F.col(text_col), length) for length in lengths]
    )
    matches = lookup_join(
        df.withColumn(term_col, F.explode(ngrams)), terms, [term_col], "left_semi"
    )
    return matches.select(*df.columns, term_col)
