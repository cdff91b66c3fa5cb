-- uses: parsed_lines
SELECT * EXCLUDE (parsing) FROM parsed_lines WHERE parsing.readable
