WITH RECURSIVE links AS MATERIALIZED ${wallet_links}, reached(origin, email) AS (
    SELECT email, email FROM links
    UNION
    SELECT origin, other.email FROM reached JOIN links USING (email) JOIN links AS other USING (wallet)
), members AS (SELECT email, min(origin) AS cluster FROM reached GROUP BY email)
SELECT email, cluster, cluster_emails, cluster_wallets
FROM members
JOIN (
    SELECT cluster, count(DISTINCT email) AS cluster_emails, count(DISTINCT wallet) AS cluster_wallets
    FROM members JOIN links USING (email) GROUP BY cluster
) USING (cluster)
