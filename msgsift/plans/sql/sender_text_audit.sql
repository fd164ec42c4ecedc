SELECT sender_id,
    count(*) AS n_messages,
    100 * count(*) FILTER (regexp_matches(text, 'å£|â£|Ì¼|Ã|Â|\x{fffd}')) / n_messages AS pct_with_mojibake,
    100 * count(*) FILTER (regexp_matches(text, '(?i)(https?://|www\.)[^\t-\r\x1c-\x20\x85\p{Z}]'))
        / n_messages AS pct_with_url,
    100 * count(*) FILTER (regexp_matches(text, '[£$€]')) / n_messages AS pct_with_money_symbol,
    100 * count(*) FILTER (
        regexp_matches(text, '(^|[^\pL\pN_])\p{Nd}([\t-\r\x1c-\x20\x85\p{Z}-]?\p{Nd}){6,}($|[^\pL\pN_])')
    ) / n_messages AS pct_with_phone_like
FROM (SELECT DISTINCT * FROM inbox)
GROUP BY 1
