-- Each message with its text, if it is UTF-8, and its document, if that text is a JSON object.
-- uses: topics/messages
SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\n\r]*\{') THEN text END AS doc
FROM (SELECT *, try(decode(msg_value)) AS text FROM messages)
