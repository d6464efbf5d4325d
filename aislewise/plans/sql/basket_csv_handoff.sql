SELECT invoice_id, customer_id, list_of_goods, purchased_at FROM customer_basket
