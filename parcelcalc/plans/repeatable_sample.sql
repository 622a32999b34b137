-- The five framework-contract rows with the smallest seeded MD5 hash.
SELECT rv_nr, ab_nr, rv_name, rv_begin, rv_ende
FROM framework_contracts
ORDER BY md5('42|' || rv_nr || '|' || ab_nr || '|' || coalesce(CAST(rv_begin AS VARCHAR), '')),
         rv_ende ASC NULLS LAST, rv_name ASC
LIMIT 5
