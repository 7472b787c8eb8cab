WITH spelled AS (
    SELECT brand, utm_campaign AS spelling, count(*) AS visit_count, count(*) FILTER (added_to_cart) AS cart_count,
        min(date) AS first_date, max(date) AS last_date
    FROM visits
    WHERE utm_campaign <> ''
    GROUP BY ALL
)
SELECT brand, first(spelling ORDER BY visit_count DESC, spelling) AS utm_campaign, count(*) AS spellings,
    sum(visit_count)::BIGINT AS sessions, sum(cart_count)::BIGINT AS sessions_with_cart_additions,
    min(first_date) AS first_date, max(last_date) AS last_date
FROM spelled
GROUP BY brand, list_transform(
    regexp_extract_all(lower(nfc_normalize(spelling)), '(?s)\p{Latin}\p{Mn}*|.'),
    lambda letter: if(regexp_matches(letter, '^\p{Latin}'), strip_accents(letter), letter)
)
