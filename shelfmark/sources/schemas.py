"""Declared schemas of the catalogue tables.

Ids are 64-bit, positions 16-bit, flags 8-bit.  Partial dates are three
nullable 16-bit columns rather than a date, because any part may be unknown.
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, ByteType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


L, S, H, B, T = LongType(), StringType(), ShortType(), ByteType(), TimestampType()

CATALOG_SCHEMAS: dict[str, StructType] = {
    "magazines": _schema(("id", L), ("name", S), ("magtype_id", S), ("link_mask", S),
                         ("archive_mask", S)),
    "issues": _schema(("id", L), ("magazine_id", L), ("parent_id", L), ("label_id", L),
                      ("label2_id", L), ("date_year", H), ("date_month", H), ("date_day", H),
                      ("volume", L), ("number", L), ("special", S), ("supplement", S),
                      ("cover_page", H)),
    "cat_labels": _schema(("id", L), ("name", S), ("labeltype_id", S), ("from_id", L),
                          ("owner_id", L), ("country_id", S)),
    "entries": _schema(("id", L), ("title", S), ("genretype_id", L), ("machinetype_id", L),
                       ("availabletype_id", S), ("issue_id", L)),
    "releases": _schema(("entry_id", L), ("release_seq", H), ("release_year", H),
                        ("release_month", H), ("release_day", H), ("currency_id", S)),
    "authors": _schema(("entry_id", L), ("author_seq", H), ("label_id", L), ("team_id", L)),
    "publishers": _schema(("entry_id", L), ("release_seq", H), ("publisher_seq", H),
                          ("label_id", L)),
    "contents": _schema(("container_id", L), ("entry_id", L), ("media_seq", H),
                        ("media_side", S), ("prog_seq", H), ("alias", S), ("label_id", L),
                        ("is_original", B)),
    "relations": _schema(("entry_id", L), ("original_id", L), ("relationtype_id", S)),
    "magrefs": _schema(("id", L), ("referencetype_id", L), ("entry_id", L), ("label_id", L),
                       ("topic_id", L), ("issue_id", L), ("page", H), ("is_original", B),
                       ("score_group", S), ("review_id", L), ("award_id", L)),
    "downloads": _schema(("id", L), ("entry_id", L), ("release_seq", H), ("file_link", S),
                         ("file_size", L), ("file_md5", S), ("filetype_id", L),
                         ("machinetype_id", L), ("scr_border", H), ("is_demo", B)),
    "stored_files": _schema(("file_link", S), ("file_size", L), ("file_md5", S),
                            ("scanned_at", T)),
}

# Tables that a dump does not hold: lists, records of partner sites, and dumps as lines.
LIST_SCHEMAS: dict[str, StructType] = {
    "tags": _schema(("id", L), ("name", S), ("tagtype_id", S), ("link", S),
                    ("members", ArrayType(_schema(("entry_id", L), ("category", S),
                                                  ("member_seq", H), ("variant", S))))),
    "entry_details": _schema(("entry_id", L),
                             ("typeins", ArrayType(_schema(("book_id", L), ("page", H),
                                                           ("is_original", B)))),
                             ("webrefs", ArrayType(_schema(("link", S), ("website_id", L)))),
                             ("ports", ArrayType(_schema(("platform_id", L), ("title", S),
                                                         ("link_system", S))))),
    "partner_feed": _schema(
        ("record_id", L), ("kind", S), ("entry_id", L), ("issue_id", L),
        ("production", _schema(
            ("title", S),
            ("parties", ArrayType(_schema(("party_name", S), ("party_website", S), ("role", S),
                                          ("competition", S), ("ranking", S)))),
            ("links", ArrayType(_schema(("link_class", S), ("parameter", S)))))),
        ("game", _schema(("name", S), ("slug", S), ("entry_ref", S), ("date_year", H))),
        ("review", _schema(
            ("text_id", L), ("review_page", S), ("award_id", L),
            ("scores", ArrayType(_schema(("header_order", L), ("review_header", S),
                                         ("review_score", S), ("score_suffix", S)))),
            ("pictures", ArrayType(_schema(("text", S), ("is_banner", B)))),
            ("review_text", S), ("review_comments", S), ("reviewers", S))),
        ("category_rule", _schema(("rule_no", L), ("find_text", S), ("put_text", S)))),
    "dump_lines": _schema(("line_no", L), ("text", S)),
}

# Tables whose first column is a surrogate id that must be unique.
ID_KEYED_TABLES = ("entries", "cat_labels", "issues", "magazines", "magrefs", "downloads")
