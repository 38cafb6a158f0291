-- Prices of the held members of each category a facility reports.
WITH q AS (
    SELECT p.chemical_id, trim(p.price)::DOUBLE * r.usd_rate AS usd,
           CASE WHEN contains(lower(replace(p.pack_size, ' ', '')), 'x') THEN lower(replace(p.pack_size, ' ', ''))
                ELSE '1x' || lower(replace(p.pack_size, ' ', '')) END AS pack
    FROM price_quotes p JOIN fx_rates r USING (currency)
    WHERE p.price IS NOT NULL AND p.price <> 'Not found'
      AND regexp_matches(trim(p.price), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
), parsed AS (
    SELECT chemical_id, usd,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 1) AS cnt,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 2) AS mass,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 3) AS u
    FROM q
), priced AS (
    SELECT chemical_id,
           usd / nullif(cnt::DOUBLE * mass::DOUBLE *
                        CASE u WHEN 'ug' THEN 1e-6 WHEN 'mg' THEN 1e-3 WHEN 'g' THEN 1.0
                               WHEN 'kg' THEN 1000.0 WHEN 'ton' THEN 907185.0 END, 0) AS usd_per_gram
    FROM parsed WHERE u <> ''
), prices AS (
    SELECT CASE WHEN regexp_matches(replace(chemical_id, '-', ''), '^[0-9]+$') THEN coalesce(nullif(ltrim(replace(chemical_id, '-', ''), '0'), ''), '0') ELSE replace(chemical_id, '-', '') END AS member_id, min(usd_per_gram) AS usd_per_gram
    FROM priced WHERE usd_per_gram IS NOT NULL GROUP BY 1
), pairs AS (
    SELECT DISTINCT r.facility_id, r.chemical_id AS category_code
    FROM release_reports r WHERE r.chemical_id IN (SELECT category_code FROM category_members)
), members AS (
    SELECT category_code, CASE WHEN regexp_matches(replace(chemical_id, '-', ''), '^[0-9]+$') THEN coalesce(nullif(ltrim(replace(chemical_id, '-', ''), '0'), ''), '0') ELSE replace(chemical_id, '-', '') END AS member_id FROM category_members
), held AS (
    SELECT facility_id, CASE WHEN regexp_matches(replace(chemical_id, '-', ''), '^[0-9]+$') THEN coalesce(nullif(ltrim(replace(chemical_id, '-', ''), '0'), ''), '0') ELSE replace(chemical_id, '-', '') END AS member_id FROM facility_holdings
)
SELECT p.facility_id, p.category_code, m.member_id, pr.usd_per_gram
FROM pairs p JOIN members m ON m.category_code = p.category_code
             JOIN held h ON h.facility_id = p.facility_id AND h.member_id = m.member_id
             JOIN prices pr ON pr.member_id = m.member_id
