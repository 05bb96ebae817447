"""DuckDB reference SQL for the product card queries."""

from shelfmill.queries.shared_sql import SPACE, parse_double, trimmed


def _parse_money(expr: str) -> str:
    return parse_double(f"regexp_replace({expr}, '[^0-9.]', '', 'g')")


_FIRST_NUMBER = parse_double("replace(regexp_extract(price_text, '[0-9,.]+'), ',', '')")
_FIRST_TOKEN = parse_double(
    f"regexp_extract(regexp_replace(price_text, '[,$]', '', 'g'), '[^{SPACE}]+')"
)
_TEXT_RATING = parse_double(f"regexp_extract({trimmed('rating_text')}, '^[0-9.]+')")
_CLASS_RATING = "TRY_CAST(regexp_extract(rating_class, 'rating-([0-9]+)', 1) AS BIGINT)"
_BRACKET_REVIEWS = r"TRY_CAST(replace(regexp_extract(review_text, '\(([0-9,]+)\)', 1), ',', '') AS BIGINT)"
_LENIENT_REVIEWS = f"""
    coalesce(TRY_CAST(regexp_extract(trim(replace({trimmed('review_text')}, ',', ''), '()'),
                                     '^[+-]?[0-9]+$') AS BIGINT), 0)"""

_CARDS = f"""(
    SELECT *,
           list_transform(price_pieces, lambda p: nullif({trimmed('p')}, '')) AS pieces,
           if(pieces[1] IS NULL, NULL, array_to_string(pieces, '.')) AS joined,
           replace(pieces[1], ',', '') || '.' || ltrim(coalesce(pieces[2], '00'), '.') AS split,
           list_filter(list_transform(price_candidates, lambda c: {trimmed('c')}),
                       lambda c: regexp_matches(c, '^[$€£][{SPACE}]?[0-9]'))[1] AS candidate
    FROM card_texts)"""

PARSE_PRICE_TEXTS = f"""
SELECT card_id, {_parse_money('price_text')} AS money_price, {_FIRST_NUMBER} AS first_number_price,
       {_FIRST_TOKEN} AS first_token_price
FROM card_texts WHERE price_text IS NOT NULL"""

PARSE_SPLIT_AND_CANDIDATE_PRICES = f"""
SELECT card_id,
       CASE WHEN regexp_full_match(split, '[0-9]+[.][0-9]+') THEN split::DOUBLE END AS split_price,
       candidate, {_parse_money('candidate')} AS candidate_price
FROM {_CARDS} WHERE price_pieces IS NOT NULL OR price_candidates IS NOT NULL"""

PARSE_RATINGS_AND_REVIEWS = f"""
SELECT card_id, {_TEXT_RATING} AS text_rating, {_CLASS_RATING} AS class_rating,
       {_BRACKET_REVIEWS} AS bracket_reviews,
       CASE WHEN review_text IS NOT NULL THEN {_LENIENT_REVIEWS} END AS lenient_reviews
FROM card_texts WHERE coalesce(rating_text, rating_class, review_text) IS NOT NULL"""

NORMALIZE_CARD_TEXTS = f"""
SELECT card_id, source, nullif({trimmed('title_text')}, '') AS title,
       CASE layout WHEN 'A' THEN {_parse_money('coalesce(candidate, joined)')}
                   WHEN 'B' THEN {_parse_money('price_text')}
                   WHEN 'C' THEN {_FIRST_NUMBER}
                   WHEN 'D' THEN {parse_double("replace(split, ',', '')")} END AS price,
       CASE layout WHEN 'A' THEN {_TEXT_RATING} WHEN 'D' THEN {_CLASS_RATING} ELSE -1 END AS rating,
       CASE layout WHEN 'A' THEN if({trimmed('review_text')} <> '', {_LENIENT_REVIEWS}, NULL)
                   WHEN 'D' THEN {_BRACKET_REVIEWS} ELSE -1 END AS review_count,
       if(layout IN ('A', 'C'), base_url, '') || nullif({trimmed('href')}, '') AS url
FROM {_CARDS} JOIN shops USING (source)
WHERE CASE layout WHEN 'B' THEN NOT contains(title, 'results for')
                  WHEN 'C' THEN title IS NOT NULL AND price IS NOT NULL
                  WHEN 'D' THEN title IS NOT NULL AND url IS NOT NULL ELSE true END"""
