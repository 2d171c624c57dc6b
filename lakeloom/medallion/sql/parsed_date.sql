-- An expression: the date that a text names, or null.
CASE WHEN regexp_full_match({text}, '(?s)[\s\x0b]*\d{4}(-\d\d?(-\d\d?([T ].*)?)?)?[\s\x0b]*')
     THEN TRY_CAST(regexp_extract(regexp_extract({text}, '[\d-]+') || '-1-1', '\d+-\d+-\d+') AS DATE)
END
