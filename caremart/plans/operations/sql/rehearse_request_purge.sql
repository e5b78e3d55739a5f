{{plans.pharmacy.cancelled_dispensing_delete}}
