SELECT id_zone, borough, name_zone, service_zone FROM zones
