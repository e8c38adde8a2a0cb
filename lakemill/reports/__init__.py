"""Supply, shop-floor, sales and finance reports over the ERP sources."""
