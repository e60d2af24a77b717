-- Every code point that has the Unicode White_Space property, as one text.
SELECT string_agg(chr(code::INTEGER), '')
FROM range(1, 12289) AS codes(code)
WHERE regexp_matches(chr(code::INTEGER), '[\t-\r\x85\pZ]')
