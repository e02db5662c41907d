SELECT customer_id, name, email, if(length(region) > 0, region, 'Unknown') AS region FROM customers
