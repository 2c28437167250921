-- Every breach of the declared rules across the nine domain tables, one row per
-- (table_name, id, rule): row rules (NOT NULL, CHECK domains, VARCHAR lengths), duplicate or
-- null primary keys, duplicate UNIQUE values, and foreign-key values naming no parent row.
WITH row_rules AS (
  SELECT 'users' AS table_name, id, unnest(list_filter([
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN email IS NULL THEN 'not_null:email' END,
    CASE WHEN password_hash IS NULL THEN 'not_null:password_hash' END,
    CASE WHEN role IS NULL THEN 'not_null:role' END,
    CASE WHEN role NOT IN ('admin', 'driver', 'client') THEN 'check:role' END,
    CASE WHEN length(name) > 255 THEN 'length:name' END,
    CASE WHEN length(email) > 255 THEN 'length:email' END,
    CASE WHEN length(password_hash) > 255 THEN 'length:password_hash' END,
    CASE WHEN length(role) > 20 THEN 'length:role' END,
    CASE WHEN length(phone) > 50 THEN 'length:phone' END,
    CASE WHEN length(avatar_url) > 500 THEN 'length:avatar_url' END], lambda x: x IS NOT NULL))
    AS rule FROM users
  UNION ALL
  SELECT 'zones', id, unnest(list_filter([
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN price_per_kg IS NULL THEN 'not_null:price_per_kg' END,
    CASE WHEN length(name) > 255 THEN 'length:name' END], lambda x: x IS NOT NULL)) FROM zones
  UNION ALL
  SELECT 'customers', id, unnest(list_filter([
    CASE WHEN company_name IS NULL THEN 'not_null:company_name' END,
    CASE WHEN contact_person IS NULL THEN 'not_null:contact_person' END,
    CASE WHEN phone IS NULL THEN 'not_null:phone' END,
    CASE WHEN status NOT IN ('active', 'inactive', 'suspended') THEN 'check:status' END,
    CASE WHEN length(company_name) > 255 THEN 'length:company_name' END,
    CASE WHEN length(contact_person) > 255 THEN 'length:contact_person' END,
    CASE WHEN length(phone) > 50 THEN 'length:phone' END,
    CASE WHEN length(alternate_phone) > 50 THEN 'length:alternate_phone' END,
    CASE WHEN length(email) > 255 THEN 'length:email' END,
    CASE WHEN length(website) > 255 THEN 'length:website' END,
    CASE WHEN length(tax_id) > 100 THEN 'length:tax_id' END,
    CASE WHEN length(business_type) > 100 THEN 'length:business_type' END,
    CASE WHEN length(business_registration) > 100 THEN 'length:business_registration' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END,
    CASE WHEN length(payment_terms) > 100 THEN 'length:payment_terms' END,
    CASE WHEN length(preferred_currency) > 3 THEN 'length:preferred_currency' END],
    lambda x: x IS NOT NULL)) FROM customers
  UNION ALL
  SELECT 'customer_addresses', id, unnest(list_filter([
    CASE WHEN type IS NULL THEN 'not_null:type' END,
    CASE WHEN label IS NULL THEN 'not_null:label' END,
    CASE WHEN address_line1 IS NULL THEN 'not_null:address_line1' END,
    CASE WHEN city IS NULL THEN 'not_null:city' END,
    CASE WHEN country IS NULL THEN 'not_null:country' END,
    CASE WHEN type NOT IN ('billing', 'shipping', 'both') THEN 'check:type' END,
    CASE WHEN length(type) > 20 THEN 'length:type' END,
    CASE WHEN length(label) > 50 THEN 'length:label' END,
    CASE WHEN length(address_line1) > 255 THEN 'length:address_line1' END,
    CASE WHEN length(address_line2) > 255 THEN 'length:address_line2' END,
    CASE WHEN length(city) > 100 THEN 'length:city' END,
    CASE WHEN length(state_province) > 100 THEN 'length:state_province' END,
    CASE WHEN length(postal_code) > 20 THEN 'length:postal_code' END,
    CASE WHEN length(country) > 100 THEN 'length:country' END], lambda x: x IS NOT NULL))
    FROM customer_addresses
  UNION ALL
  SELECT 'drivers', id, unnest(list_filter([
    CASE WHEN status NOT IN ('available', 'busy', 'offline', 'suspended') THEN 'check:status' END,
    CASE WHEN length(license_number) > 100 THEN 'length:license_number' END,
    CASE WHEN length(vehicle_type) > 50 THEN 'length:vehicle_type' END,
    CASE WHEN length(vehicle_number) > 50 THEN 'length:vehicle_number' END,
    CASE WHEN length(vehicle_model) > 100 THEN 'length:vehicle_model' END,
    CASE WHEN length(insurance_number) > 100 THEN 'length:insurance_number' END,
    CASE WHEN length(status) > 20 THEN 'length:status' END,
    CASE WHEN length(current_location) > 255 THEN 'length:current_location' END,
    CASE WHEN length(emergency_contact_name) > 255 THEN 'length:emergency_contact_name' END,
    CASE WHEN length(emergency_contact_phone) > 50 THEN 'length:emergency_contact_phone' END],
    lambda x: x IS NOT NULL)) FROM drivers
  UNION ALL
  SELECT 'shipments', id, unnest(list_filter([
    CASE WHEN tracking_number IS NULL THEN 'not_null:tracking_number' END,
    CASE WHEN origin IS NULL THEN 'not_null:origin' END,
    CASE WHEN destination IS NULL THEN 'not_null:destination' END,
    CASE WHEN weight IS NULL THEN 'not_null:weight' END,
    CASE WHEN estimated_cost IS NULL THEN 'not_null:estimated_cost' END,
    CASE WHEN priority NOT IN ('low', 'normal', 'high', 'urgent') THEN 'check:priority' END,
    CASE WHEN payment_status NOT IN ('pending', 'paid', 'refunded')
         THEN 'check:payment_status' END,
    CASE WHEN length(tracking_number) > 255 THEN 'length:tracking_number' END,
    CASE WHEN length(origin) > 255 THEN 'length:origin' END,
    CASE WHEN length(destination) > 255 THEN 'length:destination' END,
    CASE WHEN length(package_type) > 50 THEN 'length:package_type' END,
    CASE WHEN length(status) > 50 THEN 'length:status' END,
    CASE WHEN length(priority) > 20 THEN 'length:priority' END,
    CASE WHEN length(payment_method) > 50 THEN 'length:payment_method' END,
    CASE WHEN length(payment_status) > 20 THEN 'length:payment_status' END],
    lambda x: x IS NOT NULL)) FROM shipments
  UNION ALL
  SELECT 'tracking_updates', id, unnest(list_filter([
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN length(status) > 50 THEN 'length:status' END,
    CASE WHEN length(location) > 255 THEN 'length:location' END,
    CASE WHEN length(photo_url) > 500 THEN 'length:photo_url' END], lambda x: x IS NOT NULL))
    FROM tracking_updates
  UNION ALL
  SELECT 'driver_ratings', id, unnest(list_filter([
    CASE WHEN rating NOT BETWEEN 1 AND 5 THEN 'check:rating' END], lambda x: x IS NOT NULL))
    FROM driver_ratings
  UNION ALL
  SELECT 'notifications', id, unnest(list_filter([
    CASE WHEN title IS NULL THEN 'not_null:title' END,
    CASE WHEN message IS NULL THEN 'not_null:message' END,
    CASE WHEN type NOT IN ('info', 'success', 'warning', 'error') THEN 'check:type' END,
    CASE WHEN length(title) > 255 THEN 'length:title' END,
    CASE WHEN length(type) > 50 THEN 'length:type' END], lambda x: x IS NOT NULL))
    FROM notifications
), ids AS (
  SELECT 'users' AS table_name, id FROM users
  UNION ALL SELECT 'zones', id FROM zones
  UNION ALL SELECT 'customers', id FROM customers
  UNION ALL SELECT 'customer_addresses', id FROM customer_addresses
  UNION ALL SELECT 'drivers', id FROM drivers
  UNION ALL SELECT 'shipments', id FROM shipments
  UNION ALL SELECT 'tracking_updates', id FROM tracking_updates
  UNION ALL SELECT 'driver_ratings', id FROM driver_ratings
  UNION ALL SELECT 'notifications', id FROM notifications
), key_rules AS (
  SELECT table_name, id, 'primary_key' AS rule FROM ids
  WHERE id IS NULL OR (table_name, id) IN (
    SELECT (table_name, id) FROM ids WHERE id IS NOT NULL GROUP BY table_name, id
    HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'users', id, 'unique:email' FROM users WHERE email IN (
    SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'customers', id, 'unique:user_id' FROM customers WHERE user_id IN (
    SELECT user_id FROM customers WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'drivers', id, 'unique:user_id' FROM drivers WHERE user_id IN (
    SELECT user_id FROM drivers WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1)
  UNION ALL
  SELECT 'shipments', id, 'unique:tracking_number' FROM shipments WHERE tracking_number IN (
    SELECT tracking_number FROM shipments WHERE tracking_number IS NOT NULL
    GROUP BY tracking_number HAVING COUNT(*) > 1)
), fk_rules AS (
  SELECT 'customers' AS table_name, id, 'foreign_key:user_id' AS rule FROM customers
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'customer_addresses', id, 'foreign_key:customer_id' FROM customer_addresses
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'drivers', id, 'foreign_key:user_id' FROM drivers
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'shipments', id, 'foreign_key:zone_id' FROM shipments
  WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT id FROM zones WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'shipments', id, 'foreign_key:customer_id' FROM shipments
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'shipments', id, 'foreign_key:driver_id' FROM shipments
  WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'tracking_updates', id, 'foreign_key:shipment_id' FROM tracking_updates
  WHERE shipment_id IS NOT NULL
    AND shipment_id NOT IN (SELECT id FROM shipments WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'tracking_updates', id, 'foreign_key:created_by' FROM tracking_updates
  WHERE created_by IS NOT NULL
    AND created_by NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'driver_ratings', id, 'foreign_key:shipment_id' FROM driver_ratings
  WHERE shipment_id IS NOT NULL
    AND shipment_id NOT IN (SELECT id FROM shipments WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'driver_ratings', id, 'foreign_key:driver_id' FROM driver_ratings
  WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'driver_ratings', id, 'foreign_key:customer_id' FROM driver_ratings
  WHERE customer_id IS NOT NULL
    AND customer_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'notifications', id, 'foreign_key:user_id' FROM notifications
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
  UNION ALL
  SELECT 'notifications', id, 'foreign_key:related_shipment_id' FROM notifications
  WHERE related_shipment_id IS NOT NULL
    AND related_shipment_id NOT IN (SELECT id FROM shipments WHERE id IS NOT NULL)
)
SELECT DISTINCT table_name, id, rule
FROM (SELECT * FROM row_rules UNION ALL SELECT * FROM key_rules UNION ALL SELECT * FROM fk_rules)
