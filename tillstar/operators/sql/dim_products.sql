SELECT *
FROM products_d AS dimension (
    ProductID, ProductCategory, ProductNameLength, ProductDescriptionLength, ProductPhotosQuantity,
    ProductWeightInGrams, ProductLengthInCm, ProductHeightInCm, ProductWidthInCm
)
