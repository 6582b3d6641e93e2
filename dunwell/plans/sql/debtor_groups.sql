WITH RECURSIVE c AS (SELECT DISTINCT contact_id FROM contact),
handle AS (
    SELECT contact_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS h FROM phone
    WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 8
    UNION SELECT contact_id, lower(trim(address)) FROM email WHERE address LIKE '%@%'
),
member AS (SELECT handle.* FROM handle JOIN c ON c.contact_id = handle.contact_id),
link AS (SELECT DISTINCT a.contact_id AS a, b.contact_id AS b FROM member a JOIN member b ON a.h = b.h WHERE a.contact_id <> b.contact_id),
reach(a, b) AS (SELECT contact_id, contact_id FROM c UNION SELECT r.a, l.b FROM reach r JOIN link l ON l.a = r.b),
grp AS (SELECT a AS contact_id, min(b) AS group_id FROM reach GROUP BY a),
size AS (SELECT group_id, count(*) AS n FROM grp GROUP BY 1),
owed AS (
    SELECT g.group_id, count(DISTINCT a.account_id) AS accounts, CAST(sum(a.outstanding_balance) AS DECIMAL(29, 4)) AS balance
    FROM account a JOIN grp g ON g.contact_id = a.contact_id WHERE a.effective_end IS NULL GROUP BY 1
)
SELECT g.contact_id, g.group_id, s.n AS group_contacts, coalesce(o.accounts, 0) AS group_accounts, o.balance AS group_balance
FROM grp g JOIN size s ON s.group_id = g.group_id LEFT JOIN owed o ON o.group_id = g.group_id
