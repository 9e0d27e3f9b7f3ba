"""Switches for three places where the flow departs from a literal reading of
its rules because that reading contradicts the datasets' own grain.

All default to on. With every switch off (``LITERAL``) the flow computes what
the rules say word for word, duplicates and all, which is useful to measure
how much the cleaned behaviour changes.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # Trim and de-duplicate the dictionary and repair with the longest match
    # only; off, every matching entry (duplicates included) yields a row and
    # an entry with a trailing space needs two spaces after it in the model.
    clean_dictionary: bool = True
    # A blank (not only NULL) VIN or make blocks automatic admission and
    # release; off, only NULL blocks, so a flagged blank make can also be admitted.
    blank_make_blocks: bool = True
    # One current decision per listing; off, every logged decision joins the
    # audit row, multiplying it.
    latest_review_only: bool = True
    # In the inventory an undated listing counts as the newest.
    null_dates_first: bool = True


DEFAULT = Policy()
LITERAL = Policy(clean_dictionary=False, blank_make_blocks=False, latest_review_only=False)
