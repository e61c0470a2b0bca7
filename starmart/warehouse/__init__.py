"""The retail star schema: one order fact, four dimensions and a weighted store-area bridge."""
