-- Typed raw rows, numbered among their exact copies.
SELECT *, row_number() OVER (PARTITION BY claim) AS nth FROM typed_rows WHERE delivery = 'raw'
