"""Reference SQL for the word count, written for DuckDB over the ``documents`` table."""

# Unicode White_Space characters as an RE2 character class.
WHITE_SPACE_CLASS = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")

WORD_COUNT = f"""
SELECT word, COUNT(*) AS occurrences FROM (
  SELECT UNNEST(regexp_split_to_array(text, '{WHITE_SPACE_CLASS}')) AS word
  FROM documents WHERE text IS NOT NULL
) WHERE length(word) > 0 GROUP BY word
"""
