SELECT file_name, line_no, entry.name, entry.description, entry.category, entry.image,
    try_cast(regexp_extract(entry.price, '^-?\d+(\.\d+)?$') AS DOUBLE) AS price,
    entry.crusts, entry.crustSizes AS crust_sizes,
    list_sort([
        struct_pack(size_name := p.key, price := try_cast(regexp_extract(p.value, '^-?\d+(\.\d+)?$') AS DOUBLE))
        FOR p IN map_entries(entry.prices)]) AS size_prices
FROM (
    SELECT *, from_json(try_cast(line_text AS JSON), '{
        "name": "VARCHAR", "description": "VARCHAR", "category": "VARCHAR", "image": "VARCHAR", "price": "VARCHAR",
        "crusts": ["VARCHAR"], "crustSizes": ["VARCHAR"], "prices": "MAP(VARCHAR, VARCHAR)"}') AS entry
    FROM import_lines
    WHERE file_kind = 'menu' AND json_type(try_cast(line_text AS JSON)) = 'OBJECT'
)
