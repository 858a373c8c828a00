-- The live rows and distinct emails per email domain.
-- uses: replicas/final_state
SELECT CASE WHEN contains(email, '@') THEN translate(
           string_split(email, '@')[-1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) END AS email_domain,
       count(*) AS live_rows, count(DISTINCT email) AS unique_emails
FROM final_state
GROUP BY 1
