SELECT * FROM maker_sku_cells
