-- Each surviving supplier quote in US dollars per gram.
WITH q AS (
    SELECT p.chemical_id, p.currency, p.pack_size, trim(p.price)::DOUBLE * r.usd_rate AS usd,
           CASE WHEN contains(lower(replace(p.pack_size, ' ', '')), 'x') THEN lower(replace(p.pack_size, ' ', ''))
                ELSE '1x' || lower(replace(p.pack_size, ' ', '')) END AS pack
    FROM price_quotes p JOIN fx_rates r USING (currency)
    WHERE p.price IS NOT NULL AND p.price <> 'Not found'
      AND regexp_matches(trim(p.price), '^-?([0-9]+\.?[0-9]*|\.[0-9]+)$')
), parsed AS (
    SELECT chemical_id, currency, pack_size, usd,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 1) AS cnt,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 2) AS mass,
           regexp_extract(pack, '([0-9]+)x([0-9]*\.?[0-9]+)(ton|ug|mg|kg|g)', 3) AS u
    FROM q
), priced AS (
    SELECT chemical_id, currency, pack_size,
           usd / nullif(cnt::DOUBLE * mass::DOUBLE *
                        CASE u WHEN 'ug' THEN 1e-6 WHEN 'mg' THEN 1e-3 WHEN 'g' THEN 1.0
                               WHEN 'kg' THEN 1000.0 WHEN 'ton' THEN 907185.0 END, 0) AS usd_per_gram
    FROM parsed WHERE u <> ''
)
SELECT chemical_id, currency, pack_size, usd_per_gram FROM priced WHERE usd_per_gram IS NOT NULL
