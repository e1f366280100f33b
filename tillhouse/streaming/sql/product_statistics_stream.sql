SELECT name, sold, waiting FROM ${product_statistics}
