SELECT SellerID, SellerCity, SellerState, SellerZIPCode
FROM sellers_d AS dimension (SellerID, SellerZIPCode, SellerCity, SellerState)
