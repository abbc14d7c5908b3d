-- Every typed name is compared with every vendor.
WITH known AS (
    SELECT regexp_replace(vendor_no, '\.0$', '') AS vendor_no, arg_max(struct_pack(name := vendor_name), row_no).name AS vendor_name
    FROM vendor_map WHERE vendor_no IS NOT NULL GROUP BY 1
), typed AS (
    SELECT vendor_name, count(*) AS items, lower(trim(regexp_replace(vendor_name, '\s+', ' ', 'g'))) AS plain
    FROM vendor_items
    WHERE vendor_name IS NOT NULL
      AND (vendor_no IS NULL OR regexp_replace(vendor_no, '\.0$', '') NOT IN (SELECT vendor_no FROM known))
    GROUP BY vendor_name
), candidates AS (
    SELECT vendor_no, vendor_name, lower(trim(regexp_replace(vendor_name, '\s+', ' ', 'g'))) AS plain
    FROM known WHERE vendor_name IS NOT NULL
), typed_parts AS (
    SELECT *, list_distinct(list_transform(range(1, greatest(length(plain) - 1, 2)), lambda i: substring(plain, i, 3))) AS parts FROM typed
), candidate_parts AS (
    SELECT *, list_distinct(list_transform(range(1, greatest(length(plain) - 1, 2)), lambda i: substring(plain, i, 3))) AS parts FROM candidates
), compared AS (
    SELECT t.vendor_name, c.vendor_no, c.vendor_name AS suggested_name, len(list_intersect(t.parts, c.parts)) AS common, len(t.parts) + len(c.parts) AS total
    FROM typed_parts t, candidate_parts c WHERE t.plain <> '' AND c.plain <> ''
), best AS (
    SELECT *, common / (total - common) AS similarity FROM compared WHERE 2 * common >= total - common
    QUALIFY row_number() OVER (PARTITION BY vendor_name ORDER BY similarity DESC, vendor_no) = 1
)
SELECT t.vendor_name, t.items, b.vendor_no, b.suggested_name, b.similarity
FROM typed t LEFT JOIN best b USING (vendor_name)
