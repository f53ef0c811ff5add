"""Text normalisation used to match addresses across datasets."""

from __future__ import annotations

import re
import sys
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's worker-side code by value, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = "[\\t\\n\\x0B\\f\\r ]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c) -> Column:
    """Lower-case and turn each run of ASCII whitespace into one space.

    No trimming and no accent folding: a no-break space or a decomposed accent
    is kept, so such texts only match their exact counterpart.
    """
    return F.lower(F.regexp_replace(_col(c), ASCII_WHITESPACE_RUN, " "))


def compose_address(*parts) -> Column:
    """Join parts with one space, skipping null parts; all null gives ''."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def address_key(*parts) -> Column:
    """Normalised address key of the given parts (compose, then normalise)."""
    return normalize_text(compose_address(*parts))


def fold_text(c) -> Column:
    """The letters and digits of a text without accents, case or punctuation.

    The text is canonically decomposed and loses its combining marks; each run of other
    characters than letters and digits becomes one space, none at either end. Spark has
    no Unicode decomposition, so this runs in Arrow batches.
    """
    @F.arrow_udf("string")
    def fold(texts: pa.Array) -> pa.Array:
        plain = pc.replace_substring_regex(pc.utf8_normalize(texts, form="NFD"), r"\pM+", "")
        return pc.utf8_trim(pc.replace_substring_regex(pc.utf8_lower(plain), r"[^\pL\p{Nd}]+", " "), " ")

    return fold(_col(c))


def published_key_to_column(name: str) -> str:
    """Column name of a published field key: lower case, accents dropped,
    every run of other symbols one underscore, no underscore at either end.

    ``N°DPE`` gives ``n_dpe``, ``Conso_5_usages_par_m²_é_primaire`` gives
    ``conso_5_usages_par_m2_e_primaire`` and ``_i`` gives ``i``.
    """
    folded = unicodedata.normalize("NFKD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    folded = re.sub(r"[^a-z0-9]+", "_", folded.lower())
    return folded.strip("_")
