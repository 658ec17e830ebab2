SELECT claim.* FROM typed_rows WHERE delivery = 'raw'
