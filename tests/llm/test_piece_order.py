"""Merges in the order of their scores build a piece only where its parts score higher."""

from __future__ import annotations

from plancraft.llm.pieces import _forms


def test_pieces_form_in_score_order():
    assert _forms("abc", {"ab": 0, "abc": 1})
    assert not _forms("abc", {"abc": 0, "ab": 1})
    assert _forms("aaaa", {"aa": 0, "aaaa": 1})
